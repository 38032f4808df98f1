SELECT stock_id, date_id, seconds_in_bucket,
       CASE WHEN row_number() OVER (ORDER BY date_id, seconds_in_bucket, stock_id)
                 <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
FROM /*panel*/ p
