WITH s AS (
  SELECT stock_id, date_id, seconds_in_bucket, far_price, near_price, row_number() OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket) AS pos FROM /*panel*/ p),
x AS (
  SELECT *,
    last_value(far_price IGNORE NULLS) OVER f AS pv_f, last_value(CASE WHEN far_price IS NOT NULL THEN pos END IGNORE NULLS) OVER f AS pp_f,
    first_value(far_price IGNORE NULLS) OVER b AS nv_f, first_value(CASE WHEN far_price IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS np_f,
    last_value(near_price IGNORE NULLS) OVER f AS pv_n, last_value(CASE WHEN near_price IS NOT NULL THEN pos END IGNORE NULLS) OVER f AS pp_n,
    first_value(near_price IGNORE NULLS) OVER b AS nv_n, first_value(CASE WHEN near_price IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS np_n
  FROM s
  WINDOW f AS (PARTITION BY stock_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY stock_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT stock_id, date_id, seconds_in_bucket,
  CASE WHEN far_price IS NOT NULL THEN far_price WHEN pv_f IS NOT NULL AND nv_f IS NOT NULL
       THEN pv_f + (nv_f - pv_f) * (pos - pp_f) / (np_f - pp_f) ELSE pv_f END AS far_price,
  CASE WHEN near_price IS NOT NULL THEN near_price WHEN pv_n IS NOT NULL AND nv_n IS NOT NULL
       THEN pv_n + (nv_n - pv_n) * (pos - pp_n) / (np_n - pp_n) ELSE pv_n END AS near_price
FROM x
