WITH r AS (
  SELECT stock_id, date_id, seconds_in_bucket,
         CASE WHEN isnan(wap) THEN NULL ELSE wap END AS wap,
         CASE WHEN isnan(imbalance_size) THEN NULL ELSE imbalance_size END AS imbalance_size
  FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, date_id, seconds_in_bucket ORDER BY published_at) rn_
        FROM auction_book) WHERE rn_ = 1),
sp AS (SELECT stock_id, date_id, CAST(ceil(min(seconds_in_bucket) / 60) * 60 AS INTEGER) AS lo,
              CAST(floor(max(seconds_in_bucket) / 60) * 60 AS INTEGER) AS hi FROM r GROUP BY ALL),
grid AS (SELECT stock_id, date_id, CAST(unnest(range(lo, hi + 1, 60)) AS INTEGER) AS seconds_in_bucket FROM sp WHERE lo <= hi)
SELECT grid.stock_id, grid.date_id, grid.seconds_in_bucket, r.wap, r.imbalance_size, r.stock_id IS NOT NULL AS present
FROM grid LEFT JOIN r USING (stock_id, date_id, seconds_in_bucket)
