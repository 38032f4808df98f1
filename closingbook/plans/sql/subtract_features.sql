SELECT stock_id, date_id, seconds_in_bucket, ask_price - bid_price AS ask_price_minus_bid_price FROM /*panel*/ p
