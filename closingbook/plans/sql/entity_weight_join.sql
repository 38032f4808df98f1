SELECT p.stock_id, p.date_id, p.seconds_in_bucket, w.weight AS stock_weights, w.weight * p.wap AS weighted_wap
FROM /*panel*/ p LEFT JOIN index_weights w ON p.stock_id = w.stock_id
