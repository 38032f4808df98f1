SELECT stock_id, date_id, seconds_in_bucket,
  CAST(reference_price - far_price AS FLOAT) AS reference_price_minus_far_price,
  CAST(reference_price * far_price AS FLOAT) AS reference_price_times_far_price,
  (CASE WHEN (reference_price - far_price) IS NULL OR (reference_price + far_price) IS NULL THEN NULL WHEN (reference_price + far_price) = 0 THEN (CASE WHEN (reference_price - far_price) = 0 THEN NULL ELSE 0.0 END) ELSE (reference_price - far_price) / (reference_price + far_price) END) AS reference_price_far_price_imb,
  CAST(reference_price - near_price AS FLOAT) AS reference_price_minus_near_price,
  CAST(reference_price * near_price AS FLOAT) AS reference_price_times_near_price,
  (CASE WHEN (reference_price - near_price) IS NULL OR (reference_price + near_price) IS NULL THEN NULL WHEN (reference_price + near_price) = 0 THEN (CASE WHEN (reference_price - near_price) = 0 THEN NULL ELSE 0.0 END) ELSE (reference_price - near_price) / (reference_price + near_price) END) AS reference_price_near_price_imb,
  CAST(reference_price - ask_price AS FLOAT) AS reference_price_minus_ask_price,
  CAST(reference_price * ask_price AS FLOAT) AS reference_price_times_ask_price,
  (CASE WHEN (reference_price - ask_price) IS NULL OR (reference_price + ask_price) IS NULL THEN NULL WHEN (reference_price + ask_price) = 0 THEN (CASE WHEN (reference_price - ask_price) = 0 THEN NULL ELSE 0.0 END) ELSE (reference_price - ask_price) / (reference_price + ask_price) END) AS reference_price_ask_price_imb,
  CAST(reference_price - bid_price AS FLOAT) AS reference_price_minus_bid_price,
  CAST(reference_price * bid_price AS FLOAT) AS reference_price_times_bid_price,
  (CASE WHEN (reference_price - bid_price) IS NULL OR (reference_price + bid_price) IS NULL THEN NULL WHEN (reference_price + bid_price) = 0 THEN (CASE WHEN (reference_price - bid_price) = 0 THEN NULL ELSE 0.0 END) ELSE (reference_price - bid_price) / (reference_price + bid_price) END) AS reference_price_bid_price_imb,
  CAST(reference_price - wap AS FLOAT) AS reference_price_minus_wap,
  CAST(reference_price * wap AS FLOAT) AS reference_price_times_wap,
  (CASE WHEN (reference_price - wap) IS NULL OR (reference_price + wap) IS NULL THEN NULL WHEN (reference_price + wap) = 0 THEN (CASE WHEN (reference_price - wap) = 0 THEN NULL ELSE 0.0 END) ELSE (reference_price - wap) / (reference_price + wap) END) AS reference_price_wap_imb,
  CAST(far_price - near_price AS FLOAT) AS far_price_minus_near_price,
  CAST(far_price * near_price AS FLOAT) AS far_price_times_near_price,
  (CASE WHEN (far_price - near_price) IS NULL OR (far_price + near_price) IS NULL THEN NULL WHEN (far_price + near_price) = 0 THEN (CASE WHEN (far_price - near_price) = 0 THEN NULL ELSE 0.0 END) ELSE (far_price - near_price) / (far_price + near_price) END) AS far_price_near_price_imb,
  CAST(far_price - ask_price AS FLOAT) AS far_price_minus_ask_price,
  CAST(far_price * ask_price AS FLOAT) AS far_price_times_ask_price,
  (CASE WHEN (far_price - ask_price) IS NULL OR (far_price + ask_price) IS NULL THEN NULL WHEN (far_price + ask_price) = 0 THEN (CASE WHEN (far_price - ask_price) = 0 THEN NULL ELSE 0.0 END) ELSE (far_price - ask_price) / (far_price + ask_price) END) AS far_price_ask_price_imb,
  CAST(far_price - bid_price AS FLOAT) AS far_price_minus_bid_price,
  CAST(far_price * bid_price AS FLOAT) AS far_price_times_bid_price,
  (CASE WHEN (far_price - bid_price) IS NULL OR (far_price + bid_price) IS NULL THEN NULL WHEN (far_price + bid_price) = 0 THEN (CASE WHEN (far_price - bid_price) = 0 THEN NULL ELSE 0.0 END) ELSE (far_price - bid_price) / (far_price + bid_price) END) AS far_price_bid_price_imb,
  CAST(far_price - wap AS FLOAT) AS far_price_minus_wap,
  CAST(far_price * wap AS FLOAT) AS far_price_times_wap,
  (CASE WHEN (far_price - wap) IS NULL OR (far_price + wap) IS NULL THEN NULL WHEN (far_price + wap) = 0 THEN (CASE WHEN (far_price - wap) = 0 THEN NULL ELSE 0.0 END) ELSE (far_price - wap) / (far_price + wap) END) AS far_price_wap_imb,
  CAST(near_price - ask_price AS FLOAT) AS near_price_minus_ask_price,
  CAST(near_price * ask_price AS FLOAT) AS near_price_times_ask_price,
  (CASE WHEN (near_price - ask_price) IS NULL OR (near_price + ask_price) IS NULL THEN NULL WHEN (near_price + ask_price) = 0 THEN (CASE WHEN (near_price - ask_price) = 0 THEN NULL ELSE 0.0 END) ELSE (near_price - ask_price) / (near_price + ask_price) END) AS near_price_ask_price_imb,
  CAST(near_price - bid_price AS FLOAT) AS near_price_minus_bid_price,
  CAST(near_price * bid_price AS FLOAT) AS near_price_times_bid_price,
  (CASE WHEN (near_price - bid_price) IS NULL OR (near_price + bid_price) IS NULL THEN NULL WHEN (near_price + bid_price) = 0 THEN (CASE WHEN (near_price - bid_price) = 0 THEN NULL ELSE 0.0 END) ELSE (near_price - bid_price) / (near_price + bid_price) END) AS near_price_bid_price_imb,
  CAST(near_price - wap AS FLOAT) AS near_price_minus_wap,
  CAST(near_price * wap AS FLOAT) AS near_price_times_wap,
  (CASE WHEN (near_price - wap) IS NULL OR (near_price + wap) IS NULL THEN NULL WHEN (near_price + wap) = 0 THEN (CASE WHEN (near_price - wap) = 0 THEN NULL ELSE 0.0 END) ELSE (near_price - wap) / (near_price + wap) END) AS near_price_wap_imb,
  CAST(ask_price - bid_price AS FLOAT) AS ask_price_minus_bid_price,
  CAST(ask_price * bid_price AS FLOAT) AS ask_price_times_bid_price,
  (CASE WHEN (ask_price - bid_price) IS NULL OR (ask_price + bid_price) IS NULL THEN NULL WHEN (ask_price + bid_price) = 0 THEN (CASE WHEN (ask_price - bid_price) = 0 THEN NULL ELSE 0.0 END) ELSE (ask_price - bid_price) / (ask_price + bid_price) END) AS ask_price_bid_price_imb,
  CAST(ask_price - wap AS FLOAT) AS ask_price_minus_wap,
  CAST(ask_price * wap AS FLOAT) AS ask_price_times_wap,
  (CASE WHEN (ask_price - wap) IS NULL OR (ask_price + wap) IS NULL THEN NULL WHEN (ask_price + wap) = 0 THEN (CASE WHEN (ask_price - wap) = 0 THEN NULL ELSE 0.0 END) ELSE (ask_price - wap) / (ask_price + wap) END) AS ask_price_wap_imb,
  CAST(bid_price - wap AS FLOAT) AS bid_price_minus_wap,
  CAST(bid_price * wap AS FLOAT) AS bid_price_times_wap,
  (CASE WHEN (bid_price - wap) IS NULL OR (bid_price + wap) IS NULL THEN NULL WHEN (bid_price + wap) = 0 THEN (CASE WHEN (bid_price - wap) = 0 THEN NULL ELSE 0.0 END) ELSE (bid_price - wap) / (bid_price + wap) END) AS bid_price_wap_imb
FROM /*panel*/ p
