WITH v AS (SELECT imbalance_buy_sell_flag, target FROM /*panel*/ p WHERE target IS NOT NULL),
q AS (SELECT imbalance_buy_sell_flag, quantile_cont(target, 0.25) AS q1, quantile_cont(target, 0.5) AS median,
             quantile_cont(target, 0.75) AS q3 FROM v GROUP BY 1),
w AS (SELECT v.imbalance_buy_sell_flag, min(CASE WHEN target >= q1 - 1.5 * (q3 - q1) THEN target END) AS whisker_lo,
             max(CASE WHEN target <= q3 + 1.5 * (q3 - q1) THEN target END) AS whisker_hi
      FROM v JOIN q USING (imbalance_buy_sell_flag) GROUP BY 1)
SELECT q.imbalance_buy_sell_flag, q1, median, q3, q3 - q1 AS iqr, whisker_lo, whisker_hi,
       (SELECT count(*) FROM v WHERE v.imbalance_buy_sell_flag = q.imbalance_buy_sell_flag
          AND (v.target < w.whisker_lo OR v.target > w.whisker_hi)) AS outliers
FROM q JOIN w USING (imbalance_buy_sell_flag)
