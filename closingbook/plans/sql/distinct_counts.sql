SELECT 'stock_id' AS "column", count(*) AS rows, count(DISTINCT stock_id) + max(CASE WHEN stock_id IS NULL THEN 1 ELSE 0 END) AS "distinct" FROM auction_book
UNION ALL SELECT 'date_id', count(*), count(DISTINCT date_id) + max(CASE WHEN date_id IS NULL THEN 1 ELSE 0 END) FROM auction_book
UNION ALL SELECT 'seconds_in_bucket', count(*), count(DISTINCT seconds_in_bucket) + max(CASE WHEN seconds_in_bucket IS NULL THEN 1 ELSE 0 END) FROM auction_book
UNION ALL SELECT 'time_id', count(*), count(DISTINCT time_id) + max(CASE WHEN time_id IS NULL THEN 1 ELSE 0 END) FROM auction_book
UNION ALL SELECT 'row_id', count(*), count(DISTINCT row_id) + max(CASE WHEN row_id IS NULL THEN 1 ELSE 0 END) FROM auction_book
