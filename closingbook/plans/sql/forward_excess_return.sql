WITH r AS (
  SELECT p.stock_id, p.date_id, p.seconds_in_bucket, w.weight,
         CASE WHEN p.wap = 0 THEN NULL ELSE f.wap / p.wap END AS r
  FROM /*panel*/ p
  LEFT JOIN /*panel*/ f ON f.stock_id = p.stock_id AND f.date_id = p.date_id
                       AND f.seconds_in_bucket = p.seconds_in_bucket + 60
  LEFT JOIN index_weights w ON w.stock_id = p.stock_id
), idx AS (
  SELECT date_id, seconds_in_bucket,
         sum(CASE WHEN r IS NOT NULL AND weight IS NOT NULL THEN weight * r END)
           / nullif(sum(CASE WHEN r IS NOT NULL AND weight IS NOT NULL THEN weight END), 0) AS idx
  FROM r GROUP BY date_id, seconds_in_bucket
)
SELECT r.stock_id, r.date_id, r.seconds_in_bucket, 10000 * (r.r - idx.idx) AS excess_return
FROM r JOIN idx USING (date_id, seconds_in_bucket)
