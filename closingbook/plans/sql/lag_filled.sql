SELECT stock_id, date_id, seconds_in_bucket,
  last_value(wap IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wap_lag1,
  last_value(wap IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS wap_lag2,
  last_value(wap IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 3 PRECEDING) AS wap_lag3,
  last_value(matched_size IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS matched_size_lag1,
  last_value(matched_size IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS matched_size_lag2,
  last_value(matched_size IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 3 PRECEDING) AS matched_size_lag3
FROM /*panel*/ p
