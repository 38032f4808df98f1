SELECT stock_id, date_id, seconds_in_bucket,
  CASE WHEN count(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) < count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) OR ((5 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) > 0 AND (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) IS NULL) THEN NULL ELSE sqrt(greatest((((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * ((var_pop(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) + pow((avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * (avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) + (5 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 5, 2)) + (5 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * pow((first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * (avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) + (5 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 5, 2)) / 5), 0)) END AS bid_size_pstd_5,
  CASE WHEN count(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) OR ((10 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) > 0 AND (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) IS NULL) THEN NULL ELSE sqrt(greatest((((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * ((var_pop(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) + pow((avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * (avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) + (10 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 10, 2)) + (10 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * pow((first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * (avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) + (10 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 10, 2)) / 10), 0)) END AS bid_size_pstd_10,
  CASE WHEN count(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) < count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) OR ((30 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) > 0 AND (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) IS NULL) THEN NULL ELSE sqrt(greatest((((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * ((var_pop(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) + pow((avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * (avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) + (30 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 30, 2)) + (30 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * pow((first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * (avg(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) + (30 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * (first_value(bid_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 30, 2)) / 30), 0)) END AS bid_size_pstd_30,
  CASE WHEN count(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) < count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) OR ((5 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) > 0 AND (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) IS NULL) THEN NULL ELSE sqrt(greatest((((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * ((var_pop(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) + pow((avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * (avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) + (5 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 5, 2)) + (5 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * pow((first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * (avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) + (5 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) * (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 5, 2)) / 5), 0)) END AS ask_size_pstd_5,
  CASE WHEN count(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) OR ((10 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) > 0 AND (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) IS NULL) THEN NULL ELSE sqrt(greatest((((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * ((var_pop(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) + pow((avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * (avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) + (10 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 10, 2)) + (10 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * pow((first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * (avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) + (10 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) * (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 10, 2)) / 10), 0)) END AS ask_size_pstd_10,
  CASE WHEN count(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) < count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) OR ((30 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) > 0 AND (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) IS NULL) THEN NULL ELSE sqrt(greatest((((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * ((var_pop(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) + pow((avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * (avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) + (30 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 30, 2)) + (30 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * pow((first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - ((count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * (avg(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) + (30 - count(*) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * (first_value(ask_size) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 30, 2)) / 30), 0)) END AS ask_size_pstd_30
FROM /*panel*/ p
