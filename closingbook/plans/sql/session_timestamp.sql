SELECT stock_id, date_id, seconds_in_bucket,
       TIMESTAMP '2020-01-01 09:30:00' + to_days(date_id) + to_seconds(seconds_in_bucket) AS session_ts
FROM /*panel*/ p
