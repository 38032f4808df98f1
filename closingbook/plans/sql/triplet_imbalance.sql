SELECT stock_id, date_id, seconds_in_bucket,
  CASE WHEN ask_price IS NULL OR bid_price IS NULL OR wap IS NULL OR greatest(least(ask_price, bid_price), least(greatest(ask_price, bid_price), wap)) = least(ask_price, bid_price, wap) THEN NULL ELSE (greatest(ask_price, bid_price, wap) - greatest(least(ask_price, bid_price), least(greatest(ask_price, bid_price), wap))) / (greatest(least(ask_price, bid_price), least(greatest(ask_price, bid_price), wap)) - least(ask_price, bid_price, wap)) END AS ask_price_bid_price_wap_imb2,
  CASE WHEN ask_price IS NULL OR bid_price IS NULL OR reference_price IS NULL OR greatest(least(ask_price, bid_price), least(greatest(ask_price, bid_price), reference_price)) = least(ask_price, bid_price, reference_price) THEN NULL ELSE (greatest(ask_price, bid_price, reference_price) - greatest(least(ask_price, bid_price), least(greatest(ask_price, bid_price), reference_price))) / (greatest(least(ask_price, bid_price), least(greatest(ask_price, bid_price), reference_price)) - least(ask_price, bid_price, reference_price)) END AS ask_price_bid_price_reference_price_imb2,
  CASE WHEN ask_price IS NULL OR wap IS NULL OR reference_price IS NULL OR greatest(least(ask_price, wap), least(greatest(ask_price, wap), reference_price)) = least(ask_price, wap, reference_price) THEN NULL ELSE (greatest(ask_price, wap, reference_price) - greatest(least(ask_price, wap), least(greatest(ask_price, wap), reference_price))) / (greatest(least(ask_price, wap), least(greatest(ask_price, wap), reference_price)) - least(ask_price, wap, reference_price)) END AS ask_price_wap_reference_price_imb2,
  CASE WHEN bid_price IS NULL OR wap IS NULL OR reference_price IS NULL OR greatest(least(bid_price, wap), least(greatest(bid_price, wap), reference_price)) = least(bid_price, wap, reference_price) THEN NULL ELSE (greatest(bid_price, wap, reference_price) - greatest(least(bid_price, wap), least(greatest(bid_price, wap), reference_price))) / (greatest(least(bid_price, wap), least(greatest(bid_price, wap), reference_price)) - least(bid_price, wap, reference_price)) END AS bid_price_wap_reference_price_imb2,
  CASE WHEN matched_size IS NULL OR bid_size IS NULL OR ask_size IS NULL OR greatest(least(matched_size, bid_size), least(greatest(matched_size, bid_size), ask_size)) = least(matched_size, bid_size, ask_size) THEN NULL ELSE (greatest(matched_size, bid_size, ask_size) - greatest(least(matched_size, bid_size), least(greatest(matched_size, bid_size), ask_size))) / (greatest(least(matched_size, bid_size), least(greatest(matched_size, bid_size), ask_size)) - least(matched_size, bid_size, ask_size)) END AS matched_size_bid_size_ask_size_imb2,
  CASE WHEN matched_size IS NULL OR bid_size IS NULL OR imbalance_size IS NULL OR greatest(least(matched_size, bid_size), least(greatest(matched_size, bid_size), imbalance_size)) = least(matched_size, bid_size, imbalance_size) THEN NULL ELSE (greatest(matched_size, bid_size, imbalance_size) - greatest(least(matched_size, bid_size), least(greatest(matched_size, bid_size), imbalance_size))) / (greatest(least(matched_size, bid_size), least(greatest(matched_size, bid_size), imbalance_size)) - least(matched_size, bid_size, imbalance_size)) END AS matched_size_bid_size_imbalance_size_imb2,
  CASE WHEN matched_size IS NULL OR ask_size IS NULL OR imbalance_size IS NULL OR greatest(least(matched_size, ask_size), least(greatest(matched_size, ask_size), imbalance_size)) = least(matched_size, ask_size, imbalance_size) THEN NULL ELSE (greatest(matched_size, ask_size, imbalance_size) - greatest(least(matched_size, ask_size), least(greatest(matched_size, ask_size), imbalance_size))) / (greatest(least(matched_size, ask_size), least(greatest(matched_size, ask_size), imbalance_size)) - least(matched_size, ask_size, imbalance_size)) END AS matched_size_ask_size_imbalance_size_imb2,
  CASE WHEN bid_size IS NULL OR ask_size IS NULL OR imbalance_size IS NULL OR greatest(least(bid_size, ask_size), least(greatest(bid_size, ask_size), imbalance_size)) = least(bid_size, ask_size, imbalance_size) THEN NULL ELSE (greatest(bid_size, ask_size, imbalance_size) - greatest(least(bid_size, ask_size), least(greatest(bid_size, ask_size), imbalance_size))) / (greatest(least(bid_size, ask_size), least(greatest(bid_size, ask_size), imbalance_size)) - least(bid_size, ask_size, imbalance_size)) END AS bid_size_ask_size_imbalance_size_imb2
FROM /*panel*/ p
