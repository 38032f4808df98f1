WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) rn_ FROM feed_ticks) WHERE rn_ = 1)
SELECT row_id, CAST(CASE WHEN imbalance_buy_sell_flag = 0 THEN 1 ELSE 0 END AS INTEGER) AS imbalance_buy_sell_flag_0,
       CAST(CASE WHEN imbalance_buy_sell_flag = 1 THEN 1 ELSE 0 END AS INTEGER) AS imbalance_buy_sell_flag_1
FROM f
