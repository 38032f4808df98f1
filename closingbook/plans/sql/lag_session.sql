SELECT stock_id, date_id, seconds_in_bucket,
  coalesce(lag(wap, 1) OVER s, 1.0) AS wap_lag_1, coalesce(lag(wap, 2) OVER s, 1.0) AS wap_lag_2,
  coalesce(lag(wap, 3) OVER s, 1.0) AS wap_lag_3,
  coalesce(lag(reference_price, 1) OVER s, 1.0) AS reference_price_lag_1,
  coalesce(lag(reference_price, 2) OVER s, 1.0) AS reference_price_lag_2,
  coalesce(lag(reference_price, 3) OVER s, 1.0) AS reference_price_lag_3,
  coalesce(lag(matched_size, 1) OVER s, 0.0) AS matched_size_lag_1,
  coalesce(lag(matched_size, 2) OVER s, 0.0) AS matched_size_lag_2,
  coalesce(lag(matched_size, 3) OVER s, 0.0) AS matched_size_lag_3
FROM /*panel*/ p
WINDOW s AS (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket)
