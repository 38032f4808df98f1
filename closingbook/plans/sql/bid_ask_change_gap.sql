SELECT stock_id, date_id, seconds_in_bucket,
  (bid_price - lag(bid_price, 3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) - (ask_price - lag(ask_price, 3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) AS price_change_diff_3,
  (bid_size - lag(bid_size, 3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) - (ask_size - lag(ask_size, 3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) AS size_change_diff_3,
  (bid_price - lag(bid_price, 5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) - (ask_price - lag(ask_price, 5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) AS price_change_diff_5,
  (bid_size - lag(bid_size, 5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) - (ask_size - lag(ask_size, 5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) AS size_change_diff_5,
  (bid_price - lag(bid_price, 10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) - (ask_price - lag(ask_price, 10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) AS price_change_diff_10,
  (bid_size - lag(bid_size, 10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) - (ask_size - lag(ask_size, 10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)) AS size_change_diff_10
FROM /*panel*/ p
