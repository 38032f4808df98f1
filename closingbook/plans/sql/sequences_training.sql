WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket) - 1 AS pos,
    list([coalesce(CAST(wap AS FLOAT), 0), coalesce(CAST(reference_price AS FLOAT), 0),
          coalesce(CAST(matched_size AS FLOAT), 0), coalesce(CAST(imbalance_buy_sell_flag AS FLOAT), 0)])
      OVER (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS h
  FROM /*panel*/ p)
SELECT stock_id, date_id, seconds_in_bucket, list_concat(list_transform(range(greatest(60 - len(h), 0)), lambda x: [CAST(0 AS FLOAT), 0, 0, 0]), h) AS seq, target
FROM s WHERE pos % 3 = 0 AND target IS NOT NULL
