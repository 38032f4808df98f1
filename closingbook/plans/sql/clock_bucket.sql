SELECT stock_id, date_id, seconds_in_bucket,
       TIMESTAMP '2031-01-06 15:50:00' + to_days(date_id)
         + to_seconds(least(CAST(floor(seconds_in_bucket / 10) * 10 AS BIGINT), 540)) AS bucket_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_id, date_id, seconds_in_bucket ORDER BY published_at) rn_
  FROM auction_book
) WHERE rn_ = 1
