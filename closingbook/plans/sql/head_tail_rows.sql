(SELECT 'head' AS "end", stock_id, date_id, seconds_in_bucket, wap, target FROM /*panel*/ p
 ORDER BY date_id, seconds_in_bucket, stock_id LIMIT 5)
UNION ALL
(SELECT 'tail' AS "end", stock_id, date_id, seconds_in_bucket, wap, target FROM /*panel*/ p
 ORDER BY date_id DESC, seconds_in_bucket DESC, stock_id DESC LIMIT 5)
