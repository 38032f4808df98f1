SELECT stock_id, date_id, seconds_in_bucket,
  ask_price * ask_size AS ask_x_size, bid_price * bid_size AS bid_x_size,
  ask_price * ask_size - bid_price * bid_size AS ask_minus_bid,
  (CASE WHEN (ask_price * ask_size - bid_price * bid_size) IS NULL OR (ask_size + bid_size) IS NULL THEN NULL WHEN (ask_size + bid_size) = 0 THEN (CASE WHEN (ask_price * ask_size - bid_price * bid_size) = 0 THEN NULL ELSE 0.0 END) ELSE (ask_price * ask_size - bid_price * bid_size) / (ask_size + bid_size) END) AS mix_diff_price,
  (CASE WHEN (bid_size * bid_price + ask_size * ask_price) IS NULL OR (ask_size + bid_size) IS NULL THEN NULL WHEN (ask_size + bid_size) = 0 THEN (CASE WHEN (bid_size * bid_price + ask_size * ask_price) = 0 THEN NULL ELSE 0.0 END) ELSE (bid_size * bid_price + ask_size * ask_price) / (ask_size + bid_size) END) AS wwap,
  (CASE WHEN (imbalance_size) IS NULL OR (matched_size) IS NULL THEN NULL WHEN (matched_size) = 0 THEN (CASE WHEN (imbalance_size) = 0 THEN NULL ELSE 0.0 END) ELSE (imbalance_size) / (matched_size) END) AS imbalance_ratio,
  (CASE WHEN (bid_size) IS NULL OR (ask_size) IS NULL THEN NULL WHEN (ask_size) = 0 THEN (CASE WHEN (bid_size) = 0 THEN NULL ELSE 0.0 END) ELSE (bid_size) / (ask_size) END) AS bid_size_over_ask_size,
  (CASE WHEN (bid_price) IS NULL OR (ask_price) IS NULL THEN NULL WHEN (ask_price) = 0 THEN (CASE WHEN (bid_price) = 0 THEN NULL ELSE 0.0 END) ELSE (bid_price) / (ask_price) END) AS bid_price_over_ask_price,
  (CASE WHEN (bid_size - ask_size) IS NULL OR (bid_size + ask_size) IS NULL THEN NULL WHEN (bid_size + ask_size) = 0 THEN (CASE WHEN (bid_size - ask_size) = 0 THEN NULL ELSE 0.0 END) ELSE (bid_size - ask_size) / (bid_size + ask_size) END) AS imb_s1,
  (CASE WHEN (imbalance_size - matched_size) IS NULL OR (matched_size + imbalance_size) IS NULL THEN NULL WHEN (matched_size + imbalance_size) = 0 THEN (CASE WHEN (imbalance_size - matched_size) = 0 THEN NULL ELSE 0.0 END) ELSE (imbalance_size - matched_size) / (matched_size + imbalance_size) END) AS imb_s2
FROM /*panel*/ p
