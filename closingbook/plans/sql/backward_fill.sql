SELECT stock_id, date_id, seconds_in_bucket,
  first_value(far_price IGNORE NULLS) OVER e AS far_price,
  first_value(near_price IGNORE NULLS) OVER e AS near_price
FROM /*panel*/ p
WINDOW e AS (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
