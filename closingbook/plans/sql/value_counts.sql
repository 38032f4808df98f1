WITH v AS (
  UNPIVOT (SELECT CAST(stock_id AS BIGINT) AS stock_id, CAST(date_id AS BIGINT) AS date_id,
                  CAST(seconds_in_bucket AS BIGINT) AS seconds_in_bucket,
                  CAST(imbalance_buy_sell_flag AS BIGINT) AS imbalance_buy_sell_flag,
                  CAST(time_id AS BIGINT) AS time_id FROM /*panel*/ p)
  ON stock_id, date_id, seconds_in_bucket, imbalance_buy_sell_flag, time_id INTO NAME "column" VALUE value
), c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", value, n, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
