WITH v AS (SELECT CAST(imbalance_size AS DOUBLE) AS imbalance_size, CAST(imbalance_buy_sell_flag AS DOUBLE) AS imbalance_buy_sell_flag,
  reference_price, matched_size, far_price, near_price, bid_price, bid_size, ask_price, ask_size, wap, target FROM /*panel*/ p),
l AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM v) ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE val)
SELECT a.col AS col_a, b.col AS col_b, count(*) AS n,
       CASE WHEN a.col = b.col AND count(*) >= 2 AND var_pop(a.val) > 0 THEN 1.0
            WHEN count(*) >= 2 AND var_pop(a.val) > 0 AND var_pop(b.val) > 0
            THEN covar_pop(a.val, b.val) / sqrt(var_pop(a.val) * var_pop(b.val)) END AS r
FROM l a JOIN l b ON a.rid = b.rid
WHERE a.val IS NOT NULL AND b.val IS NOT NULL
GROUP BY a.col, b.col
