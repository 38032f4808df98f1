SELECT stock_id, date_id, seconds_in_bucket,
  coalesce(avg(wap) OVER s, 1.0) AS wap_expanding_mean,
  coalesce(avg(reference_price) OVER s, 1.0) AS reference_price_expanding_mean
FROM /*panel*/ p
WINDOW s AS (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
