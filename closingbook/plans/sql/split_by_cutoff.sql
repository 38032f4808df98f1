SELECT stock_id, date_id, seconds_in_bucket, CASE WHEN date_id <= 435 THEN 'train' ELSE 'test' END AS split
FROM /*panel*/ p
