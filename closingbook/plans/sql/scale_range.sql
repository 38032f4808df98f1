WITH f AS (SELECT min(wap) AS mn_wap, max(wap) AS mx_wap, max(abs(wap)) AS ma_wap, quantile_cont(wap, 0.25) AS q1_wap, quantile_cont(wap, 0.5) AS md_wap, quantile_cont(wap, 0.75) AS q3_wap, min(matched_size) AS mn_matched_size, max(matched_size) AS mx_matched_size, max(abs(matched_size)) AS ma_matched_size, quantile_cont(matched_size, 0.25) AS q1_matched_size, quantile_cont(matched_size, 0.5) AS md_matched_size, quantile_cont(matched_size, 0.75) AS q3_matched_size FROM (SELECT * FROM /*panel*/ q WHERE date_id <= floor(0.8 * (SELECT max(date_id) FROM /*panel*/ z))) t)
SELECT stock_id, date_id, seconds_in_bucket, (wap - mn_wap) / (CASE WHEN (mx_wap - mn_wap) IS NULL OR (mx_wap - mn_wap) = 0 THEN 1 ELSE (mx_wap - mn_wap) END) AS wap_minmax, wap / (CASE WHEN (ma_wap) IS NULL OR (ma_wap) = 0 THEN 1 ELSE (ma_wap) END) AS wap_maxabs, (wap - md_wap) / (CASE WHEN (q3_wap - q1_wap) IS NULL OR (q3_wap - q1_wap) = 0 THEN 1 ELSE (q3_wap - q1_wap) END) AS wap_robust, (matched_size - mn_matched_size) / (CASE WHEN (mx_matched_size - mn_matched_size) IS NULL OR (mx_matched_size - mn_matched_size) = 0 THEN 1 ELSE (mx_matched_size - mn_matched_size) END) AS matched_size_minmax, matched_size / (CASE WHEN (ma_matched_size) IS NULL OR (ma_matched_size) = 0 THEN 1 ELSE (ma_matched_size) END) AS matched_size_maxabs, (matched_size - md_matched_size) / (CASE WHEN (q3_matched_size - q1_matched_size) IS NULL OR (q3_matched_size - q1_matched_size) = 0 THEN 1 ELSE (q3_matched_size - q1_matched_size) END) AS matched_size_robust
FROM /*panel*/ p, f
