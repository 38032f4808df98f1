SELECT * FROM (
  SELECT stock_id, date_id, seconds_in_bucket,
         CAST(row_number() OVER (PARTITION BY stock_id ORDER BY date_id DESC, seconds_in_bucket DESC) AS INTEGER) AS rows_from_end,
         wap
  FROM /*panel*/ p) WHERE rows_from_end <= 21
