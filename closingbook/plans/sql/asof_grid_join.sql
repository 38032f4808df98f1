WITH r AS (
  SELECT stock_id, date_id, seconds_in_bucket,
         CASE WHEN isnan(wap) THEN NULL ELSE wap END AS wap,
         CASE WHEN isnan(imbalance_size) THEN NULL ELSE imbalance_size END AS imbalance_size,
         CASE WHEN isnan(matched_size) THEN NULL ELSE matched_size END AS matched_size
  FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, date_id, seconds_in_bucket ORDER BY published_at) rn_
        FROM auction_book) WHERE rn_ = 1),
g AS (SELECT DISTINCT stock_id, date_id FROM r),
grid AS (SELECT g.stock_id, g.date_id, CAST(s.s AS INTEGER) AS s FROM g, range(600) s(s)),
m AS (SELECT grid.stock_id, grid.date_id, grid.s, max(r.seconds_in_bucket) AS src_second
      FROM grid LEFT JOIN r ON r.stock_id = grid.stock_id AND r.date_id = grid.date_id AND r.seconds_in_bucket <= grid.s
      GROUP BY ALL)
SELECT m.stock_id, m.date_id, m.s, m.src_second, r.wap, r.imbalance_size, r.matched_size
FROM m LEFT JOIN r ON r.stock_id = m.stock_id AND r.date_id = m.date_id AND r.seconds_in_bucket = m.src_second
