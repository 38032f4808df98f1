SELECT stock_id, date_id, seconds_in_bucket, wap_diff, matched_size_diff,
  coalesce(wap_diff - lag(wap_diff) OVER s, 0.0) AS wap_diff_diff,
  coalesce(matched_size_diff - lag(matched_size_diff) OVER s, 0.0) AS matched_size_diff_diff
FROM (
  SELECT stock_id, date_id, seconds_in_bucket,
    coalesce(wap - lag(wap) OVER s, 0.0) AS wap_diff,
    coalesce(matched_size - lag(matched_size) OVER s, 0.0) AS matched_size_diff
  FROM /*panel*/ p
  WINDOW s AS (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket)
) q
WINDOW s AS (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket)
