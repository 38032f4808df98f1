SELECT stock_id, date_id, seconds_in_bucket,
  stddev_samp(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS bid_size_std_5,
  stddev_samp(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS bid_size_std_10,
  stddev_samp(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS bid_size_std_30,
  stddev_samp(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ask_size_std_5,
  stddev_samp(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ask_size_std_10,
  stddev_samp(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ask_size_std_30
FROM /*panel*/ p
