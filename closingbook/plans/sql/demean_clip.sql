SELECT stock_id, date_id, seconds_in_bucket, p,
       CASE WHEN p IS NOT NULL THEN least(greatest(p - avg(p) OVER (PARTITION BY date_id, seconds_in_bucket), -64), 64) END AS out
FROM (SELECT *, imbalance_buy_sell_flag * imbalance_size / 100000 AS p FROM /*panel*/ x)
