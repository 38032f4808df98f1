WITH f AS (SELECT min(target) AS lo, max(target) AS hi, median(matched_size) AS md_matched_size, min(matched_size) AS mn_matched_size, max(matched_size) AS mx_matched_size, median(reference_price) AS md_reference_price, min(reference_price) AS mn_reference_price, max(reference_price) AS mx_reference_price FROM /*panel*/ t)
SELECT stock_id, date_id, seconds_in_bucket, CASE WHEN matched_size IS NULL THEN NULL WHEN matched_size < md_matched_size THEN (CASE WHEN mn_matched_size = 0 THEN NULL ELSE matched_size * (lo / mn_matched_size) END) ELSE (CASE WHEN mx_matched_size = 0 THEN NULL ELSE matched_size * (hi / mx_matched_size) END) END AS matched_size, CASE WHEN reference_price IS NULL THEN NULL WHEN reference_price < md_reference_price THEN (CASE WHEN mn_reference_price = 0 THEN NULL ELSE reference_price * (lo / mn_reference_price) END) ELSE (CASE WHEN mx_reference_price = 0 THEN NULL ELSE reference_price * (hi / mx_reference_price) END) END AS reference_price
FROM /*panel*/ p, f
