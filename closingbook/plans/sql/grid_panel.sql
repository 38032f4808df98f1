SELECT stock_id, date_id, seconds_in_bucket,
       CASE WHEN isnan(imbalance_size) THEN NULL ELSE imbalance_size END AS imbalance_size,
       imbalance_buy_sell_flag,
       CASE WHEN isnan(reference_price) THEN NULL ELSE reference_price END AS reference_price,
       CASE WHEN isnan(matched_size) THEN NULL ELSE matched_size END AS matched_size,
       CASE WHEN isnan(far_price) THEN NULL ELSE far_price END AS far_price,
       CASE WHEN isnan(near_price) THEN NULL ELSE near_price END AS near_price,
       CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END AS bid_price,
       CASE WHEN isnan(bid_size) THEN NULL ELSE bid_size END AS bid_size,
       CASE WHEN isnan(ask_price) THEN NULL ELSE ask_price END AS ask_price,
       CASE WHEN isnan(ask_size) THEN NULL ELSE ask_size END AS ask_size,
       CASE WHEN isnan(wap) THEN NULL ELSE wap END AS wap,
       CASE WHEN isnan(target) THEN NULL ELSE target END AS target,
       time_id, row_id, published_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_id, date_id, seconds_in_bucket
                               ORDER BY published_at) AS rn_
  FROM auction_book
  WHERE seconds_in_bucket % 10 = 0 AND seconds_in_bucket BETWEEN 0 AND 540
) WHERE rn_ = 1
