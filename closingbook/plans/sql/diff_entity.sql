SELECT stock_id, date_id, seconds_in_bucket,
  ask_price - lag(ask_price, 1) OVER e AS ask_price_diff_1,
  ask_price - lag(ask_price, 3) OVER e AS ask_price_diff_3,
  ask_price - lag(ask_price, 5) OVER e AS ask_price_diff_5,
  ask_price - lag(ask_price, 10) OVER e AS ask_price_diff_10,
  bid_price - lag(bid_price, 1) OVER e AS bid_price_diff_1,
  bid_price - lag(bid_price, 3) OVER e AS bid_price_diff_3,
  bid_price - lag(bid_price, 5) OVER e AS bid_price_diff_5,
  bid_price - lag(bid_price, 10) OVER e AS bid_price_diff_10,
  ask_size - lag(ask_size, 1) OVER e AS ask_size_diff_1,
  ask_size - lag(ask_size, 3) OVER e AS ask_size_diff_3,
  ask_size - lag(ask_size, 5) OVER e AS ask_size_diff_5,
  ask_size - lag(ask_size, 10) OVER e AS ask_size_diff_10,
  bid_size - lag(bid_size, 1) OVER e AS bid_size_diff_1,
  bid_size - lag(bid_size, 3) OVER e AS bid_size_diff_3,
  bid_size - lag(bid_size, 5) OVER e AS bid_size_diff_5,
  bid_size - lag(bid_size, 10) OVER e AS bid_size_diff_10,
  weighted_wap - lag(weighted_wap, 1) OVER e AS weighted_wap_diff_1,
  weighted_wap - lag(weighted_wap, 3) OVER e AS weighted_wap_diff_3,
  weighted_wap - lag(weighted_wap, 5) OVER e AS weighted_wap_diff_5,
  weighted_wap - lag(weighted_wap, 10) OVER e AS weighted_wap_diff_10,
  price_spread - lag(price_spread, 1) OVER e AS price_spread_diff_1,
  price_spread - lag(price_spread, 3) OVER e AS price_spread_diff_3,
  price_spread - lag(price_spread, 5) OVER e AS price_spread_diff_5,
  price_spread - lag(price_spread, 10) OVER e AS price_spread_diff_10
FROM (SELECT p.*, w.weight * p.wap AS weighted_wap, p.ask_price - p.bid_price AS price_spread
      FROM /*panel*/ p LEFT JOIN index_weights w ON p.stock_id = w.stock_id) q
WINDOW e AS (PARTITION BY stock_id ORDER BY date_id, seconds_in_bucket)
