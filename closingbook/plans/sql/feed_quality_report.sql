SELECT batch_id, count(*) AS rows, count(DISTINCT row_id) AS distinct_row_ids,
       count_if(redelivered) AS redelivered, count_if(late) AS late,
       count_if(time_id IS NULL) AS null_time_id, count(DISTINCT stock_id) AS stocks
FROM (
  SELECT f.*,
    EXISTS (SELECT 1 FROM feed_ticks g WHERE g.row_id = f.row_id AND g.arrived_at < f.arrived_at
            AND g.batch_id <= f.batch_id) AS redelivered,
    f.batch_id > min(f.batch_id) OVER (PARTITION BY f.date_id, f.seconds_in_bucket) AS late
  FROM feed_ticks f) GROUP BY batch_id
