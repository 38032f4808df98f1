SELECT stock_id, date_id, seconds_in_bucket, micro_price, wap - micro_price AS wap_gap
FROM (
  SELECT *, CASE WHEN bid_size + ask_size = 0 THEN NULL
                 ELSE (bid_price * ask_size + ask_price * bid_size) / (bid_size + ask_size) END AS micro_price
  FROM /*panel*/ p
)
