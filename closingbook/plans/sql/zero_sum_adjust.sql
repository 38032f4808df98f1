WITH a AS (
  SELECT row_id, min_by(t, (batch_id, t)) AS p FROM (
    SELECT row_id, batch_id, coalesce(TRY_CAST(trim(target) AS DOUBLE), 1.0) AS t
    FROM prediction_template WHERE row_id <> 'row_id') GROUP BY row_id),
f AS (
  SELECT row_id, date_id, seconds_in_bucket,
         CASE WHEN isnan(bid_size) THEN NULL ELSE bid_size END + CASE WHEN isnan(ask_size) THEN NULL ELSE ask_size END AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) rn FROM feed_ticks) WHERE rn = 1),
j AS (SELECT a.row_id, f.date_id, f.seconds_in_bucket, a.p, f.v FROM a JOIN f USING (row_id) WHERE f.v IS NOT NULL)
SELECT row_id, date_id, seconds_in_bucket,
       p - sqrt(v) * sum(p) OVER t / nullif(sum(sqrt(v)) OVER t, 0) AS adjusted
FROM j WINDOW t AS (PARTITION BY date_id, seconds_in_bucket)
