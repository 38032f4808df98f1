SELECT stock_id, date_id, seconds_in_bucket,
  lag(wap, 1) OVER x AS wap_lag_1,
  lag(wap, 2) OVER x AS wap_lag_2,
  lag(imbalance_size, 1) OVER x AS imbalance_size_lag_1,
  lag(imbalance_size, 2) OVER x AS imbalance_size_lag_2
FROM /*panel*/ p
WINDOW x AS (PARTITION BY date_id, seconds_in_bucket ORDER BY stock_id)
