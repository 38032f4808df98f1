SELECT stock_id, date_id, seconds_in_bucket,
  CASE WHEN count(d_ask_price_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(d_ask_price_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_diff_ask_price_3,
  CASE WHEN count(d_ask_price_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(d_ask_price_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_ask_price_3,
  CASE WHEN count(d_bid_price_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(d_bid_price_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_diff_bid_price_3,
  CASE WHEN count(d_bid_price_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(d_bid_price_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_bid_price_3,
  CASE WHEN count(d_ask_size_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(d_ask_size_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_diff_ask_size_3,
  CASE WHEN count(d_ask_size_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(d_ask_size_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_ask_size_3,
  CASE WHEN count(d_bid_size_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(d_bid_size_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_diff_bid_size_3,
  CASE WHEN count(d_bid_size_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(d_bid_size_3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_bid_size_3,
  CASE WHEN count(d_ask_price_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(d_ask_price_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_diff_ask_price_5,
  CASE WHEN count(d_ask_price_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(d_ask_price_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_ask_price_5,
  CASE WHEN count(d_bid_price_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(d_bid_price_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_diff_bid_price_5,
  CASE WHEN count(d_bid_price_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(d_bid_price_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_bid_price_5,
  CASE WHEN count(d_ask_size_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(d_ask_size_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_diff_ask_size_5,
  CASE WHEN count(d_ask_size_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(d_ask_size_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_ask_size_5,
  CASE WHEN count(d_bid_size_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(d_bid_size_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_diff_bid_size_5,
  CASE WHEN count(d_bid_size_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(d_bid_size_5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_bid_size_5,
  CASE WHEN count(d_ask_price_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN avg(d_ask_price_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS rolling_diff_ask_price_10,
  CASE WHEN count(d_ask_price_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN stddev_samp(d_ask_price_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_ask_price_10,
  CASE WHEN count(d_bid_price_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN avg(d_bid_price_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS rolling_diff_bid_price_10,
  CASE WHEN count(d_bid_price_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN stddev_samp(d_bid_price_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_bid_price_10,
  CASE WHEN count(d_ask_size_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN avg(d_ask_size_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS rolling_diff_ask_size_10,
  CASE WHEN count(d_ask_size_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN stddev_samp(d_ask_size_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_ask_size_10,
  CASE WHEN count(d_bid_size_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN avg(d_bid_size_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS rolling_diff_bid_size_10,
  CASE WHEN count(d_bid_size_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN stddev_samp(d_bid_size_10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS rolling_std_diff_bid_size_10
FROM (SELECT stock_id, date_id, seconds_in_bucket,
    ask_price - lag(ask_price, 3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_ask_price_3,
    ask_price - lag(ask_price, 5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_ask_price_5,
    ask_price - lag(ask_price, 10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_ask_price_10,
    bid_price - lag(bid_price, 3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_bid_price_3,
    bid_price - lag(bid_price, 5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_bid_price_5,
    bid_price - lag(bid_price, 10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_bid_price_10,
    ask_size - lag(ask_size, 3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_ask_size_3,
    ask_size - lag(ask_size, 5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_ask_size_5,
    ask_size - lag(ask_size, 10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_ask_size_10,
    bid_size - lag(bid_size, 3) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_bid_size_3,
    bid_size - lag(bid_size, 5) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_bid_size_5,
    bid_size - lag(bid_size, 10) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS d_bid_size_10
  FROM /*panel*/ p) q
