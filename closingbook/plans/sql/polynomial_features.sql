SELECT stock_id, date_id, seconds_in_bucket,
  reference_price * reference_price AS reference_price_sq, reference_price * wap AS reference_price_x_wap,
  reference_price * bid_price AS reference_price_x_bid_price, reference_price * ask_price AS reference_price_x_ask_price,
  wap * wap AS wap_sq, wap * bid_price AS wap_x_bid_price, wap * ask_price AS wap_x_ask_price,
  bid_price * bid_price AS bid_price_sq, bid_price * ask_price AS bid_price_x_ask_price,
  ask_price * ask_price AS ask_price_sq
FROM /*panel*/ p
