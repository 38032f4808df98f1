SELECT stock_id, date_id, seconds_in_bucket,
       ask_price - bid_price AS price_spread,
       imbalance_size * (ask_price - bid_price) AS price_pressure,
       (ask_price - bid_price) * (CASE WHEN bid_size + ask_size = 0
            THEN (CASE WHEN bid_size - ask_size = 0 THEN NULL ELSE 0 END)
            ELSE (bid_size - ask_size) / (bid_size + ask_size) END) AS market_urgency,
       (ask_size - bid_size) * (far_price - near_price) AS depth_pressure,
       CASE WHEN ask_price - bid_price IS NULL THEN NULL
            WHEN bid_size + ask_size = 0 THEN (CASE WHEN ask_price - bid_price = 0 THEN NULL ELSE 0 END)
            ELSE (ask_price - bid_price) / (bid_size + ask_size) END AS spread_depth_ratio,
       CASE WHEN ask_price - bid_price IS NULL THEN NULL
            WHEN wap = 0 THEN (CASE WHEN ask_price - bid_price = 0 THEN NULL ELSE 0 END)
            ELSE (ask_price - bid_price) / wap END AS relative_spread
FROM /*panel*/ p
