SELECT stock_id, date_id, seconds_in_bucket, CASE WHEN seconds_in_bucket < 300 THEN 'early' ELSE 'late' END AS segment
FROM /*panel*/ p
