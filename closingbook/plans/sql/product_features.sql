SELECT stock_id, date_id, seconds_in_bucket,
       coalesce(imbalance_buy_sell_flag, 1) * coalesce(reference_price, 1) * coalesce(ask_price, 1)
         * coalesce(bid_price, 1) AS imbalance_buy_sell_flag_reference_price_ask_price_bid_price,
       coalesce(imbalance_buy_sell_flag, 1) * coalesce(far_price, 1) * coalesce(near_price, 1)
         * coalesce(ask_price, 1) AS imbalance_buy_sell_flag_far_price_near_price_ask_price
FROM /*panel*/ p
