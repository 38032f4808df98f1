SELECT 'stock_id' AS "column", count_if(stock_id IS NULL) AS missing, count_if(stock_id IS NULL) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'date_id' AS "column", count_if(date_id IS NULL) AS missing, count_if(date_id IS NULL) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'seconds_in_bucket' AS "column", count_if(seconds_in_bucket IS NULL) AS missing, count_if(seconds_in_bucket IS NULL) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'imbalance_size' AS "column", count_if(imbalance_size IS NULL OR isnan(imbalance_size)) AS missing, count_if(imbalance_size IS NULL OR isnan(imbalance_size)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'imbalance_buy_sell_flag' AS "column", count_if(imbalance_buy_sell_flag IS NULL) AS missing, count_if(imbalance_buy_sell_flag IS NULL) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'reference_price' AS "column", count_if(reference_price IS NULL OR isnan(reference_price)) AS missing, count_if(reference_price IS NULL OR isnan(reference_price)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'matched_size' AS "column", count_if(matched_size IS NULL OR isnan(matched_size)) AS missing, count_if(matched_size IS NULL OR isnan(matched_size)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'far_price' AS "column", count_if(far_price IS NULL OR isnan(far_price)) AS missing, count_if(far_price IS NULL OR isnan(far_price)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'near_price' AS "column", count_if(near_price IS NULL OR isnan(near_price)) AS missing, count_if(near_price IS NULL OR isnan(near_price)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'bid_price' AS "column", count_if(bid_price IS NULL OR isnan(bid_price)) AS missing, count_if(bid_price IS NULL OR isnan(bid_price)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'bid_size' AS "column", count_if(bid_size IS NULL OR isnan(bid_size)) AS missing, count_if(bid_size IS NULL OR isnan(bid_size)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'ask_price' AS "column", count_if(ask_price IS NULL OR isnan(ask_price)) AS missing, count_if(ask_price IS NULL OR isnan(ask_price)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'ask_size' AS "column", count_if(ask_size IS NULL OR isnan(ask_size)) AS missing, count_if(ask_size IS NULL OR isnan(ask_size)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'wap' AS "column", count_if(wap IS NULL OR isnan(wap)) AS missing, count_if(wap IS NULL OR isnan(wap)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'target' AS "column", count_if(target IS NULL OR isnan(target)) AS missing, count_if(target IS NULL OR isnan(target)) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'time_id' AS "column", count_if(time_id IS NULL) AS missing, count_if(time_id IS NULL) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'row_id' AS "column", count_if(row_id IS NULL) AS missing, count_if(row_id IS NULL) > 0 AS has_missing FROM auction_book
UNION ALL SELECT 'published_at' AS "column", count_if(published_at IS NULL) AS missing, count_if(published_at IS NULL) > 0 AS has_missing FROM auction_book
