SELECT stock_id, date_id, seconds_in_bucket,
  last_value(far_price IGNORE NULLS) OVER e AS far_price,
  last_value(near_price IGNORE NULLS) OVER e AS near_price,
  last_value(reference_price IGNORE NULLS) OVER e AS reference_price,
  last_value(wap IGNORE NULLS) OVER e AS wap,
  last_value(imbalance_size IGNORE NULLS) OVER e AS imbalance_size,
  last_value(matched_size IGNORE NULLS) OVER e AS matched_size
FROM /*panel*/ p
WINDOW e AS (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
