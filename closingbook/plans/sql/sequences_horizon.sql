WITH s AS (
  SELECT *, row_number() OVER e - 1 AS pos, count(*) OVER (PARTITION BY stock_id) AS r,
    list([coalesce(CAST(wap AS FLOAT), 0), coalesce(CAST(reference_price AS FLOAT), 0),
          coalesce(CAST(matched_size AS FLOAT), 0), coalesce(CAST(imbalance_buy_sell_flag AS FLOAT), 0)])
      OVER (e ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS x,
    list(target) OVER (e ROWS BETWEEN 30 FOLLOWING AND 35 FOLLOWING) AS y
  FROM /*panel*/ p
  WINDOW e AS (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket))
SELECT stock_id, CAST(pos / 5 AS INTEGER) AS k, date_id AS start_date_id, seconds_in_bucket AS start_seconds, x, y
FROM s WHERE pos % 5 = 0 AND pos / 5 < floor((r - 36) / 5)
