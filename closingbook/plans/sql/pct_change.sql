SELECT stock_id, date_id, seconds_in_bucket,
  CASE WHEN ff_matched_size IS NULL OR lag(ff_matched_size, 1) OVER e IS NULL THEN NULL WHEN lag(ff_matched_size, 1) OVER e = 0 THEN (CASE WHEN ff_matched_size = 0 THEN NULL ELSE 0 END) ELSE ff_matched_size / lag(ff_matched_size, 1) OVER e - 1 END AS matched_size_ret_1,
  CASE WHEN ff_matched_size IS NULL OR lag(ff_matched_size, 3) OVER e IS NULL THEN NULL WHEN lag(ff_matched_size, 3) OVER e = 0 THEN (CASE WHEN ff_matched_size = 0 THEN NULL ELSE 0 END) ELSE ff_matched_size / lag(ff_matched_size, 3) OVER e - 1 END AS matched_size_ret_3,
  CASE WHEN ff_matched_size IS NULL OR lag(ff_matched_size, 5) OVER e IS NULL THEN NULL WHEN lag(ff_matched_size, 5) OVER e = 0 THEN (CASE WHEN ff_matched_size = 0 THEN NULL ELSE 0 END) ELSE ff_matched_size / lag(ff_matched_size, 5) OVER e - 1 END AS matched_size_ret_5,
  CASE WHEN ff_matched_size IS NULL OR lag(ff_matched_size, 10) OVER e IS NULL THEN NULL WHEN lag(ff_matched_size, 10) OVER e = 0 THEN (CASE WHEN ff_matched_size = 0 THEN NULL ELSE 0 END) ELSE ff_matched_size / lag(ff_matched_size, 10) OVER e - 1 END AS matched_size_ret_10,
  CASE WHEN ff_imbalance_size IS NULL OR lag(ff_imbalance_size, 1) OVER e IS NULL THEN NULL WHEN lag(ff_imbalance_size, 1) OVER e = 0 THEN (CASE WHEN ff_imbalance_size = 0 THEN NULL ELSE 0 END) ELSE ff_imbalance_size / lag(ff_imbalance_size, 1) OVER e - 1 END AS imbalance_size_ret_1,
  CASE WHEN ff_imbalance_size IS NULL OR lag(ff_imbalance_size, 3) OVER e IS NULL THEN NULL WHEN lag(ff_imbalance_size, 3) OVER e = 0 THEN (CASE WHEN ff_imbalance_size = 0 THEN NULL ELSE 0 END) ELSE ff_imbalance_size / lag(ff_imbalance_size, 3) OVER e - 1 END AS imbalance_size_ret_3,
  CASE WHEN ff_imbalance_size IS NULL OR lag(ff_imbalance_size, 5) OVER e IS NULL THEN NULL WHEN lag(ff_imbalance_size, 5) OVER e = 0 THEN (CASE WHEN ff_imbalance_size = 0 THEN NULL ELSE 0 END) ELSE ff_imbalance_size / lag(ff_imbalance_size, 5) OVER e - 1 END AS imbalance_size_ret_5,
  CASE WHEN ff_imbalance_size IS NULL OR lag(ff_imbalance_size, 10) OVER e IS NULL THEN NULL WHEN lag(ff_imbalance_size, 10) OVER e = 0 THEN (CASE WHEN ff_imbalance_size = 0 THEN NULL ELSE 0 END) ELSE ff_imbalance_size / lag(ff_imbalance_size, 10) OVER e - 1 END AS imbalance_size_ret_10,
  CASE WHEN ff_reference_price IS NULL OR lag(ff_reference_price, 1) OVER e IS NULL THEN NULL WHEN lag(ff_reference_price, 1) OVER e = 0 THEN (CASE WHEN ff_reference_price = 0 THEN NULL ELSE 0 END) ELSE ff_reference_price / lag(ff_reference_price, 1) OVER e - 1 END AS reference_price_ret_1,
  CASE WHEN ff_reference_price IS NULL OR lag(ff_reference_price, 3) OVER e IS NULL THEN NULL WHEN lag(ff_reference_price, 3) OVER e = 0 THEN (CASE WHEN ff_reference_price = 0 THEN NULL ELSE 0 END) ELSE ff_reference_price / lag(ff_reference_price, 3) OVER e - 1 END AS reference_price_ret_3,
  CASE WHEN ff_reference_price IS NULL OR lag(ff_reference_price, 5) OVER e IS NULL THEN NULL WHEN lag(ff_reference_price, 5) OVER e = 0 THEN (CASE WHEN ff_reference_price = 0 THEN NULL ELSE 0 END) ELSE ff_reference_price / lag(ff_reference_price, 5) OVER e - 1 END AS reference_price_ret_5,
  CASE WHEN ff_reference_price IS NULL OR lag(ff_reference_price, 10) OVER e IS NULL THEN NULL WHEN lag(ff_reference_price, 10) OVER e = 0 THEN (CASE WHEN ff_reference_price = 0 THEN NULL ELSE 0 END) ELSE ff_reference_price / lag(ff_reference_price, 10) OVER e - 1 END AS reference_price_ret_10,
  CASE WHEN ff_imbalance_buy_sell_flag IS NULL OR lag(ff_imbalance_buy_sell_flag, 1) OVER e IS NULL THEN NULL WHEN lag(ff_imbalance_buy_sell_flag, 1) OVER e = 0 THEN (CASE WHEN ff_imbalance_buy_sell_flag = 0 THEN NULL ELSE 0 END) ELSE ff_imbalance_buy_sell_flag / lag(ff_imbalance_buy_sell_flag, 1) OVER e - 1 END AS imbalance_buy_sell_flag_ret_1,
  CASE WHEN ff_imbalance_buy_sell_flag IS NULL OR lag(ff_imbalance_buy_sell_flag, 3) OVER e IS NULL THEN NULL WHEN lag(ff_imbalance_buy_sell_flag, 3) OVER e = 0 THEN (CASE WHEN ff_imbalance_buy_sell_flag = 0 THEN NULL ELSE 0 END) ELSE ff_imbalance_buy_sell_flag / lag(ff_imbalance_buy_sell_flag, 3) OVER e - 1 END AS imbalance_buy_sell_flag_ret_3,
  CASE WHEN ff_imbalance_buy_sell_flag IS NULL OR lag(ff_imbalance_buy_sell_flag, 5) OVER e IS NULL THEN NULL WHEN lag(ff_imbalance_buy_sell_flag, 5) OVER e = 0 THEN (CASE WHEN ff_imbalance_buy_sell_flag = 0 THEN NULL ELSE 0 END) ELSE ff_imbalance_buy_sell_flag / lag(ff_imbalance_buy_sell_flag, 5) OVER e - 1 END AS imbalance_buy_sell_flag_ret_5,
  CASE WHEN ff_imbalance_buy_sell_flag IS NULL OR lag(ff_imbalance_buy_sell_flag, 10) OVER e IS NULL THEN NULL WHEN lag(ff_imbalance_buy_sell_flag, 10) OVER e = 0 THEN (CASE WHEN ff_imbalance_buy_sell_flag = 0 THEN NULL ELSE 0 END) ELSE ff_imbalance_buy_sell_flag / lag(ff_imbalance_buy_sell_flag, 10) OVER e - 1 END AS imbalance_buy_sell_flag_ret_10
FROM (SELECT stock_id, date_id, seconds_in_bucket,
    last_value(matched_size IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_matched_size,
    last_value(imbalance_size IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_imbalance_size,
    last_value(reference_price IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_reference_price,
    last_value(imbalance_buy_sell_flag IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_imbalance_buy_sell_flag
  FROM /*panel*/ p) q
WINDOW e AS (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)
