SELECT stock_id, date_id, seconds_in_bucket,
  CASE WHEN count(wap) OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2 THEN avg(wap) OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) ELSE 1.0 END AS wap_rolling_mean2,
  CASE WHEN count(wap) OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(wap) OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) ELSE 1.0 END AS wap_rolling_mean5,
  CASE WHEN count(matched_size) OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2 THEN avg(matched_size) OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) ELSE 1.0 END AS matched_size_rolling_mean2,
  CASE WHEN count(matched_size) OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(matched_size) OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) ELSE 1.0 END AS matched_size_rolling_mean5
FROM /*panel*/ p
