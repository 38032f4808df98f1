WITH a AS (
  SELECT row_id, min_by(t, (batch_id, t)) AS p FROM (
    SELECT row_id, batch_id, coalesce(TRY_CAST(trim(target) AS DOUBLE), 1.0) AS t
    FROM prediction_template WHERE row_id <> 'row_id') GROUP BY row_id),
l AS (
  SELECT date_id, concat_ws('_', date_id, seconds_in_bucket, stock_id) AS row_id, min(revealed_target) AS y
  FROM revealed_targets WHERE revealed_target IS NOT NULL GROUP BY date_id, seconds_in_bucket, stock_id),
e AS (SELECT l.date_id, l.y, l.y - a.p AS e FROM a JOIN l USING (row_id))
SELECT date_id, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse,
       CASE WHEN var_pop(y) * count(*) = 0 THEN NULL ELSE 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2,
       avg(greatest(0.1 * e, (0.1 - 1) * e)) AS pinball_10,
       avg(greatest(0.5 * e, (0.5 - 1) * e)) AS pinball_50,
       avg(greatest(0.9 * e, (0.9 - 1) * e)) AS pinball_90
FROM e GROUP BY ROLLUP (date_id)
