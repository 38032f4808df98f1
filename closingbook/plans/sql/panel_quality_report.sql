WITH r AS (
  SELECT *, NOT (seconds_in_bucket % 10 = 0 AND seconds_in_bucket BETWEEN 0 AND 540) AS off,
         min(published_at) OVER (PARTITION BY stock_id, date_id, seconds_in_bucket) AS key_first,
         CAST(CAST(min(published_at) OVER (PARTITION BY date_id) AS DATE) AS TIMESTAMPTZ)
           + INTERVAL 15 HOUR + INTERVAL 50 MINUTE + to_seconds(seconds_in_bucket) AS tick_time
  FROM auction_book
), d AS (
  SELECT date_id, count(*) AS rows, count_if(off) AS off_grid,
         count_if(NOT off AND published_at > key_first) AS superseded,
         count_if(published_at > tick_time + INTERVAL 60 SECOND) AS late,
         sum(CASE WHEN isnan(imbalance_size) THEN 1 ELSE 0 END + CASE WHEN isnan(reference_price) THEN 1 ELSE 0 END
           + CASE WHEN isnan(matched_size) THEN 1 ELSE 0 END + CASE WHEN isnan(far_price) THEN 1 ELSE 0 END
           + CASE WHEN isnan(near_price) THEN 1 ELSE 0 END + CASE WHEN isnan(bid_price) THEN 1 ELSE 0 END
           + CASE WHEN isnan(bid_size) THEN 1 ELSE 0 END + CASE WHEN isnan(ask_price) THEN 1 ELSE 0 END
           + CASE WHEN isnan(ask_size) THEN 1 ELSE 0 END + CASE WHEN isnan(wap) THEN 1 ELSE 0 END
           + CASE WHEN isnan(target) THEN 1 ELSE 0 END) AS nan_values,
         count_if(NOT off AND (target IS NULL OR isnan(target))) AS null_target_rows
  FROM r GROUP BY date_id
), c AS (
  SELECT date_id, sum(n - 1) AS exact_copies FROM (
    SELECT date_id, count(*) AS n FROM auction_book GROUP BY stock_id, date_id, seconds_in_bucket, imbalance_size, imbalance_buy_sell_flag, reference_price, matched_size, far_price, near_price, bid_price, bid_size, ask_price, ask_size, wap, target, time_id, row_id, published_at) GROUP BY date_id
), h AS (
  SELECT date_id, count_if(halted) AS halted_stock_days FROM (
    SELECT date_id, stock_id, bool_and(wap IS NULL OR isnan(wap)) AS halted FROM auction_book
    WHERE seconds_in_bucket % 10 = 0 AND seconds_in_bucket BETWEEN 0 AND 540 GROUP BY date_id, stock_id)
  GROUP BY date_id
)
SELECT d.date_id, d.rows, d.off_grid, d.superseded, coalesce(c.exact_copies, 0) AS exact_copies, d.late,
       d.nan_values, coalesce(h.halted_stock_days, 0) AS halted_stock_days, d.null_target_rows
FROM d LEFT JOIN c USING (date_id) LEFT JOIN h USING (date_id)
