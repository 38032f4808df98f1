SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_id, date_id, seconds_in_bucket ORDER BY published_at) AS rn_
  FROM auction_book) WHERE rn_ = 1
