WITH s AS (SELECT stock_id, count(*) AS n, avg(target) AS mean, stddev_samp(target) AS std
           FROM /*panel*/ p WHERE target IS NOT NULL GROUP BY stock_id)
SELECT stock_id, n, mean, std, CAST(row_number() OVER (ORDER BY mean, stock_id) AS INTEGER) AS rank_by_mean FROM s
