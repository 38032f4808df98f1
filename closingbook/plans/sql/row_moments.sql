SELECT stock_id, date_id, seconds_in_bucket, all_prices_mean, all_sizes_mean, all_prices_std, all_sizes_std, all_prices_skew, all_sizes_skew,
  all_prices_kurt, all_sizes_kurt FROM (
SELECT *, sqrt(CASE WHEN n_prices >= 2 THEN (coalesce(pow(reference_price - all_prices_mean, 2), 0) + coalesce(pow(far_price - all_prices_mean, 2), 0) + coalesce(pow(near_price - all_prices_mean, 2), 0) + coalesce(pow(ask_price - all_prices_mean, 2), 0) + coalesce(pow(bid_price - all_prices_mean, 2), 0) + coalesce(pow(wap - all_prices_mean, 2), 0)) / n_prices * n_prices / (n_prices - 1) END) AS all_prices_std, CASE WHEN n_prices >= 3 THEN (CASE WHEN (coalesce(pow(reference_price - all_prices_mean, 2), 0) + coalesce(pow(far_price - all_prices_mean, 2), 0) + coalesce(pow(near_price - all_prices_mean, 2), 0) + coalesce(pow(ask_price - all_prices_mean, 2), 0) + coalesce(pow(bid_price - all_prices_mean, 2), 0) + coalesce(pow(wap - all_prices_mean, 2), 0)) / n_prices = 0 THEN 0 ELSE ((coalesce(pow(reference_price - all_prices_mean, 3), 0) + coalesce(pow(far_price - all_prices_mean, 3), 0) + coalesce(pow(near_price - all_prices_mean, 3), 0) + coalesce(pow(ask_price - all_prices_mean, 3), 0) + coalesce(pow(bid_price - all_prices_mean, 3), 0) + coalesce(pow(wap - all_prices_mean, 3), 0)) / n_prices / pow((coalesce(pow(reference_price - all_prices_mean, 2), 0) + coalesce(pow(far_price - all_prices_mean, 2), 0) + coalesce(pow(near_price - all_prices_mean, 2), 0) + coalesce(pow(ask_price - all_prices_mean, 2), 0) + coalesce(pow(bid_price - all_prices_mean, 2), 0) + coalesce(pow(wap - all_prices_mean, 2), 0)) / n_prices, 1.5)) * sqrt(n_prices * (n_prices - 1)) / (n_prices - 2) END) END AS all_prices_skew, CASE WHEN n_prices >= 4 THEN (CASE WHEN (coalesce(pow(reference_price - all_prices_mean, 2), 0) + coalesce(pow(far_price - all_prices_mean, 2), 0) + coalesce(pow(near_price - all_prices_mean, 2), 0) + coalesce(pow(ask_price - all_prices_mean, 2), 0) + coalesce(pow(bid_price - all_prices_mean, 2), 0) + coalesce(pow(wap - all_prices_mean, 2), 0)) / n_prices = 0 THEN 0 ELSE ((n_prices + 1) * ((coalesce(pow(reference_price - all_prices_mean, 4), 0) + coalesce(pow(far_price - all_prices_mean, 4), 0) + coalesce(pow(near_price - all_prices_mean, 4), 0) + coalesce(pow(ask_price - all_prices_mean, 4), 0) + coalesce(pow(bid_price - all_prices_mean, 4), 0) + coalesce(pow(wap - all_prices_mean, 4), 0)) / n_prices / ((coalesce(pow(reference_price - all_prices_mean, 2), 0) + coalesce(pow(far_price - all_prices_mean, 2), 0) + coalesce(pow(near_price - all_prices_mean, 2), 0) + coalesce(pow(ask_price - all_prices_mean, 2), 0) + coalesce(pow(bid_price - all_prices_mean, 2), 0) + coalesce(pow(wap - all_prices_mean, 2), 0)) / n_prices * (coalesce(pow(reference_price - all_prices_mean, 2), 0) + coalesce(pow(far_price - all_prices_mean, 2), 0) + coalesce(pow(near_price - all_prices_mean, 2), 0) + coalesce(pow(ask_price - all_prices_mean, 2), 0) + coalesce(pow(bid_price - all_prices_mean, 2), 0) + coalesce(pow(wap - all_prices_mean, 2), 0)) / n_prices) - 3) + 6) * (n_prices - 1) / ((n_prices - 2) * (n_prices - 3)) END) END AS all_prices_kurt, sqrt(CASE WHEN n_sizes >= 2 THEN (coalesce(pow(matched_size - all_sizes_mean, 2), 0) + coalesce(pow(bid_size - all_sizes_mean, 2), 0) + coalesce(pow(ask_size - all_sizes_mean, 2), 0) + coalesce(pow(imbalance_size - all_sizes_mean, 2), 0)) / n_sizes * n_sizes / (n_sizes - 1) END) AS all_sizes_std, CASE WHEN n_sizes >= 3 THEN (CASE WHEN (coalesce(pow(matched_size - all_sizes_mean, 2), 0) + coalesce(pow(bid_size - all_sizes_mean, 2), 0) + coalesce(pow(ask_size - all_sizes_mean, 2), 0) + coalesce(pow(imbalance_size - all_sizes_mean, 2), 0)) / n_sizes = 0 THEN 0 ELSE ((coalesce(pow(matched_size - all_sizes_mean, 3), 0) + coalesce(pow(bid_size - all_sizes_mean, 3), 0) + coalesce(pow(ask_size - all_sizes_mean, 3), 0) + coalesce(pow(imbalance_size - all_sizes_mean, 3), 0)) / n_sizes / pow((coalesce(pow(matched_size - all_sizes_mean, 2), 0) + coalesce(pow(bid_size - all_sizes_mean, 2), 0) + coalesce(pow(ask_size - all_sizes_mean, 2), 0) + coalesce(pow(imbalance_size - all_sizes_mean, 2), 0)) / n_sizes, 1.5)) * sqrt(n_sizes * (n_sizes - 1)) / (n_sizes - 2) END) END AS all_sizes_skew, CASE WHEN n_sizes >= 4 THEN (CASE WHEN (coalesce(pow(matched_size - all_sizes_mean, 2), 0) + coalesce(pow(bid_size - all_sizes_mean, 2), 0) + coalesce(pow(ask_size - all_sizes_mean, 2), 0) + coalesce(pow(imbalance_size - all_sizes_mean, 2), 0)) / n_sizes = 0 THEN 0 ELSE ((n_sizes + 1) * ((coalesce(pow(matched_size - all_sizes_mean, 4), 0) + coalesce(pow(bid_size - all_sizes_mean, 4), 0) + coalesce(pow(ask_size - all_sizes_mean, 4), 0) + coalesce(pow(imbalance_size - all_sizes_mean, 4), 0)) / n_sizes / ((coalesce(pow(matched_size - all_sizes_mean, 2), 0) + coalesce(pow(bid_size - all_sizes_mean, 2), 0) + coalesce(pow(ask_size - all_sizes_mean, 2), 0) + coalesce(pow(imbalance_size - all_sizes_mean, 2), 0)) / n_sizes * (coalesce(pow(matched_size - all_sizes_mean, 2), 0) + coalesce(pow(bid_size - all_sizes_mean, 2), 0) + coalesce(pow(ask_size - all_sizes_mean, 2), 0) + coalesce(pow(imbalance_size - all_sizes_mean, 2), 0)) / n_sizes) - 3) + 6) * (n_sizes - 1) / ((n_sizes - 2) * (n_sizes - 3)) END) END AS all_sizes_kurt FROM (
SELECT *, ((CASE WHEN reference_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN far_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN near_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN ask_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN bid_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wap IS NOT NULL THEN 1 ELSE 0 END)) AS n_prices, CASE WHEN ((CASE WHEN reference_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN far_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN near_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN ask_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN bid_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wap IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(reference_price, 0) + coalesce(far_price, 0) + coalesce(near_price, 0) + coalesce(ask_price, 0) + coalesce(bid_price, 0) + coalesce(wap, 0)) / ((CASE WHEN reference_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN far_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN near_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN ask_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN bid_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wap IS NOT NULL THEN 1 ELSE 0 END)) END AS all_prices_mean, ((CASE WHEN matched_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN bid_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN ask_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN imbalance_size IS NOT NULL THEN 1 ELSE 0 END)) AS n_sizes, CASE WHEN ((CASE WHEN matched_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN bid_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN ask_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN imbalance_size IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(matched_size, 0) + coalesce(bid_size, 0) + coalesce(ask_size, 0) + coalesce(imbalance_size, 0)) / ((CASE WHEN matched_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN bid_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN ask_size IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN imbalance_size IS NOT NULL THEN 1 ELSE 0 END)) END AS all_sizes_mean FROM /*panel*/ p))
