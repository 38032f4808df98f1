WITH f AS (
  SELECT * EXCLUDE (bid_size, ask_size, imbalance_size, matched_size, bid_price, ask_price),
    CASE WHEN isnan(bid_size) THEN NULL ELSE bid_size END AS bid_size, CASE WHEN isnan(ask_size) THEN NULL ELSE ask_size END AS ask_size,
    CASE WHEN isnan(imbalance_size) THEN NULL ELSE imbalance_size END AS imbalance_size,
    CASE WHEN isnan(matched_size) THEN NULL ELSE matched_size END AS matched_size,
    CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END AS bid_price, CASE WHEN isnan(ask_price) THEN NULL ELSE ask_price END AS ask_price
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) rn_ FROM feed_ticks) WHERE rn_ = 1)
SELECT row_id, stock_id, date_id, seconds_in_bucket, ask_size + bid_size AS volume, (ask_price + bid_price) / 2 AS mid_price,
  (CASE WHEN (bid_size - ask_size) IS NULL OR (bid_size + ask_size) IS NULL THEN NULL WHEN (bid_size + ask_size) = 0 THEN (CASE WHEN (bid_size - ask_size) = 0 THEN NULL ELSE 0.0 END) ELSE (bid_size - ask_size) / (bid_size + ask_size) END) AS liquidity_imbalance,
  (CASE WHEN (imbalance_size - matched_size) IS NULL OR (imbalance_size + matched_size) IS NULL THEN NULL WHEN (imbalance_size + matched_size) = 0 THEN (CASE WHEN (imbalance_size - matched_size) = 0 THEN NULL ELSE 0.0 END) ELSE (imbalance_size - matched_size) / (imbalance_size + matched_size) END) AS matched_imbalance,
  (CASE WHEN (bid_size) IS NULL OR (ask_size) IS NULL THEN NULL WHEN (ask_size) = 0 THEN (CASE WHEN (bid_size) = 0 THEN NULL ELSE 0.0 END) ELSE (bid_size) / (ask_size) END) AS size_imbalance, ask_price - bid_price AS price_spread
FROM f
