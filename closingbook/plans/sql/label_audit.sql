WITH implied AS (
  SELECT a.stock_id, a.date_id, a.seconds_in_bucket, a.target,
         CASE WHEN a.wap > 0 AND b.wap > 0 THEN 10000 * (b.wap / a.wap - 1) - a.target END AS move
  FROM /*panel*/ a LEFT JOIN /*panel*/ b
    ON a.stock_id = b.stock_id AND a.date_id = b.date_id AND b.seconds_in_bucket = a.seconds_in_bucket + 60
), middle AS (
  SELECT date_id, seconds_in_bucket, median(move) AS m FROM implied GROUP BY ALL
)
SELECT stock_id, date_id, count(target) AS labelled, count(move) AS checked,
       avg(abs(move - m)) AS mean_gap, max(abs(move - m)) AS max_gap
FROM implied JOIN middle USING (date_id, seconds_in_bucket)
GROUP BY stock_id, date_id
