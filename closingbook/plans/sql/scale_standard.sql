WITH f AS (SELECT avg(wap) AS m_wap, CASE WHEN stddev_pop(wap) IS NULL OR stddev_pop(wap) = 0 THEN 1 ELSE stddev_pop(wap) END AS s_wap, avg(matched_size) AS m_matched_size, CASE WHEN stddev_pop(matched_size) IS NULL OR stddev_pop(matched_size) = 0 THEN 1 ELSE stddev_pop(matched_size) END AS s_matched_size, avg(imbalance_size) AS m_imbalance_size, CASE WHEN stddev_pop(imbalance_size) IS NULL OR stddev_pop(imbalance_size) = 0 THEN 1 ELSE stddev_pop(imbalance_size) END AS s_imbalance_size, avg(bid_size) AS m_bid_size, CASE WHEN stddev_pop(bid_size) IS NULL OR stddev_pop(bid_size) = 0 THEN 1 ELSE stddev_pop(bid_size) END AS s_bid_size, avg(ask_size) AS m_ask_size, CASE WHEN stddev_pop(ask_size) IS NULL OR stddev_pop(ask_size) = 0 THEN 1 ELSE stddev_pop(ask_size) END AS s_ask_size FROM (SELECT * FROM /*panel*/ q WHERE date_id <= floor(0.8 * (SELECT max(date_id) FROM /*panel*/ z))) t)
SELECT stock_id, date_id, seconds_in_bucket, (wap - m_wap) / s_wap AS wap, (matched_size - m_matched_size) / s_matched_size AS matched_size, (imbalance_size - m_imbalance_size) / s_imbalance_size AS imbalance_size, (bid_size - m_bid_size) / s_bid_size AS bid_size, (ask_size - m_ask_size) / s_ask_size AS ask_size
FROM /*panel*/ p, f
