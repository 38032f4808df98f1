WITH m AS (SELECT stock_id, median(bid_size) + median(ask_size) AS median_vol FROM /*panel*/ p GROUP BY stock_id),
     t AS (SELECT sum(bid_size + ask_size) AS total FROM /*panel*/ p),
     f AS (
  SELECT p.*, m.median_vol, p.bid_size + p.ask_size AS bid_plus_ask_sizes,
         CAST(CASE WHEN p.bid_size + p.ask_size > m.median_vol THEN 1 ELSE 0 END AS INTEGER) AS high_volume
  FROM /*panel*/ p LEFT JOIN m ON p.stock_id = m.stock_id)
SELECT stock_id, date_id, seconds_in_bucket, median_vol, bid_plus_ask_sizes, high_volume,
       high_volume * bid_plus_ask_sizes / t.total AS high_volume_ratio,
       high_volume * imbalance_size AS high_volume_imbalance_size,
       high_volume * matched_size AS low_volume_matched_size
FROM f, t
