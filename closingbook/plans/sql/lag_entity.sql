SELECT stock_id, date_id, seconds_in_bucket,
  lag(matched_size, 1) OVER e AS matched_size_shift_1,
  lag(matched_size, 3) OVER e AS matched_size_shift_3,
  lag(matched_size, 5) OVER e AS matched_size_shift_5,
  lag(matched_size, 10) OVER e AS matched_size_shift_10,
  lag(imbalance_size, 1) OVER e AS imbalance_size_shift_1,
  lag(imbalance_size, 3) OVER e AS imbalance_size_shift_3,
  lag(imbalance_size, 5) OVER e AS imbalance_size_shift_5,
  lag(imbalance_size, 10) OVER e AS imbalance_size_shift_10,
  lag(reference_price, 1) OVER e AS reference_price_shift_1,
  lag(reference_price, 3) OVER e AS reference_price_shift_3,
  lag(reference_price, 5) OVER e AS reference_price_shift_5,
  lag(reference_price, 10) OVER e AS reference_price_shift_10,
  lag(imbalance_buy_sell_flag, 1) OVER e AS imbalance_buy_sell_flag_shift_1,
  lag(imbalance_buy_sell_flag, 3) OVER e AS imbalance_buy_sell_flag_shift_3,
  lag(imbalance_buy_sell_flag, 5) OVER e AS imbalance_buy_sell_flag_shift_5,
  lag(imbalance_buy_sell_flag, 10) OVER e AS imbalance_buy_sell_flag_shift_10
FROM /*panel*/ p
WINDOW e AS (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)
