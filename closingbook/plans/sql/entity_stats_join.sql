WITH s AS (
  SELECT stock_id,
         median(bid_size) + median(ask_size) AS global_median_size,
         stddev_samp(bid_size) + stddev_samp(ask_size) AS global_std_size,
         max(bid_size) - min(bid_size) AS global_ptp_size,
         median(bid_price) + median(ask_price) AS global_median_price,
         stddev_samp(bid_price) + stddev_samp(ask_price) AS global_std_price,
         max(bid_price) - min(ask_price) AS global_ptp_price
  FROM /*panel*/ p GROUP BY stock_id
)
SELECT p.stock_id, p.date_id, p.seconds_in_bucket, s.* EXCLUDE (stock_id)
FROM /*panel*/ p LEFT JOIN s ON p.stock_id = s.stock_id
