WITH s AS (
  SELECT stock_id, date_id, list([coalesce(CAST(wap AS FLOAT), 0), coalesce(CAST(reference_price AS FLOAT), 0),
        coalesce(CAST(matched_size AS FLOAT), 0), coalesce(CAST(imbalance_buy_sell_flag AS FLOAT), 0)] ORDER BY seconds_in_bucket) AS steps_
  FROM /*panel*/ p GROUP BY ALL)
SELECT stock_id, date_id, CAST(least(len(steps_), 60) AS INTEGER) AS steps,
  list_concat(list_transform(range(greatest(60 - len(steps_), 0)), lambda x: [CAST(0 AS FLOAT), 0, 0, 0]),
              steps_[greatest(len(steps_) - 59, 1):]) AS seq
FROM s
