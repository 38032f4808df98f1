WITH md AS (SELECT median(wap) AS md_wap, median(matched_size) AS md_matched_size, median(imbalance_size) AS md_imbalance_size FROM /*panel*/ t),
f AS (SELECT md.*, avg(coalesce(wap, md_wap)) AS m_wap, CASE WHEN stddev_pop(coalesce(wap, md_wap)) = 0 THEN 1 ELSE stddev_pop(coalesce(wap, md_wap)) END AS s_wap, avg(coalesce(matched_size, md_matched_size)) AS m_matched_size, CASE WHEN stddev_pop(coalesce(matched_size, md_matched_size)) = 0 THEN 1 ELSE stddev_pop(coalesce(matched_size, md_matched_size)) END AS s_matched_size, avg(coalesce(imbalance_size, md_imbalance_size)) AS m_imbalance_size, CASE WHEN stddev_pop(coalesce(imbalance_size, md_imbalance_size)) = 0 THEN 1 ELSE stddev_pop(coalesce(imbalance_size, md_imbalance_size)) END AS s_imbalance_size FROM /*panel*/ t, md GROUP BY ALL),
feed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) rn_ FROM feed_ticks) WHERE rn_ = 1)
SELECT row_id, (coalesce(CASE WHEN isnan(wap) THEN NULL ELSE wap END, md_wap) - m_wap) / s_wap AS wap, (coalesce(CASE WHEN isnan(matched_size) THEN NULL ELSE matched_size END, md_matched_size) - m_matched_size) / s_matched_size AS matched_size, (coalesce(CASE WHEN isnan(imbalance_size) THEN NULL ELSE imbalance_size END, md_imbalance_size) - m_imbalance_size) / s_imbalance_size AS imbalance_size
FROM feed, f
