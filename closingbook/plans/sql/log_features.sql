SELECT stock_id, date_id, seconds_in_bucket,
       CASE WHEN imbalance_size IS NOT NULL THEN ln(1 + greatest(imbalance_size, 1e-5)) END AS imbalance_size_log,
       CASE WHEN matched_size IS NOT NULL THEN ln(1 + greatest(matched_size, 1e-5)) END AS matched_size_log,
       CASE WHEN bid_size IS NOT NULL THEN ln(1 + greatest(bid_size, 1e-5)) END AS bid_size_log,
       CASE WHEN ask_size IS NOT NULL THEN ln(1 + greatest(ask_size, 1e-5)) END AS ask_size_log
FROM /*panel*/ p
