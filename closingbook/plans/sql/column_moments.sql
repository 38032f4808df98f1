WITH v AS (
  UNPIVOT (SELECT CAST(imbalance_size AS DOUBLE) AS imbalance_size, CAST(imbalance_buy_sell_flag AS DOUBLE) AS imbalance_buy_sell_flag, CAST(reference_price AS DOUBLE) AS reference_price, CAST(matched_size AS DOUBLE) AS matched_size, CAST(far_price AS DOUBLE) AS far_price, CAST(near_price AS DOUBLE) AS near_price, CAST(bid_price AS DOUBLE) AS bid_price, CAST(bid_size AS DOUBLE) AS bid_size, CAST(ask_price AS DOUBLE) AS ask_price, CAST(ask_size AS DOUBLE) AS ask_size, CAST(wap AS DOUBLE) AS wap, CAST(target AS DOUBLE) AS target FROM /*panel*/ p) ON imbalance_size, imbalance_buy_sell_flag, reference_price, matched_size, far_price, near_price, bid_price, bid_size, ask_price, ask_size, wap, target INTO NAME "column" VALUE value
)
SELECT "column", count(value) AS n,
       CASE WHEN count(value) >= 2 THEN var_samp(value) END AS var,
       CASE WHEN count(value) >= 3 THEN (CASE WHEN var_pop(value) = 0 THEN 0 ELSE skewness(value) END) END AS skew,
       CASE WHEN count(value) >= 4 THEN (CASE WHEN var_pop(value) = 0 THEN 0 ELSE kurtosis(value) END) END AS kurt
FROM v GROUP BY "column"
