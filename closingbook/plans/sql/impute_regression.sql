WITH f AS (SELECT regr_intercept(matched_size, reference_price) AS a, regr_slope(matched_size, reference_price) AS b,
                  regr_avgx(matched_size, reference_price) AS mx FROM /*panel*/ t)
SELECT stock_id, date_id, seconds_in_bucket, coalesce(matched_size, a + b * coalesce(reference_price, mx)) AS matched_size,
       matched_size IS NULL AND coalesce(matched_size, a + b * coalesce(reference_price, mx)) IS NOT NULL AS imputed
FROM /*panel*/ p, f
