SELECT stock_id, date_id, seconds_in_bucket,
       CAST(date_id % 5 AS INTEGER) AS dow,
       CAST(seconds_in_bucket % 60 AS INTEGER) AS seconds,
       CAST(floor(seconds_in_bucket / 60) AS INTEGER) AS minute,
       CAST(540 - seconds_in_bucket AS INTEGER) AS time_to_market_close,
       CAST(600 * date_id + seconds_in_bucket AS INTEGER) AS running_second
FROM /*panel*/ p
