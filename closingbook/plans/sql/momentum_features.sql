SELECT stock_id, date_id, seconds_in_bucket,
  CASE WHEN x IS NULL OR lag(x, 6) OVER e IS NULL THEN NULL WHEN lag(x, 6) OVER e = 0 THEN (CASE WHEN x = 0 THEN NULL ELSE 0.0 END)
       ELSE x / lag(x, 6) OVER e - 1 END AS wap_momentum,
  (CASE WHEN (imbalance_size - lag(imbalance_size, 1) OVER e) IS NULL OR (matched_size) IS NULL THEN NULL WHEN (matched_size) = 0 THEN (CASE WHEN (imbalance_size - lag(imbalance_size, 1) OVER e) = 0 THEN NULL ELSE 0.0 END) ELSE (imbalance_size - lag(imbalance_size, 1) OVER e) / (matched_size) END) AS imbalance_momentum,
  (ask_price - bid_price) - lag(ask_price - bid_price, 1) OVER e AS spread_intensity
FROM (SELECT q.*, last_value(ww IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
      FROM (SELECT p.*, w.weight * p.wap AS ww FROM /*panel*/ p LEFT JOIN index_weights w USING (stock_id)) q) r
WINDOW e AS (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)
