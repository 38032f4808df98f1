SELECT row_id, min_by(t, (batch_id, t)) AS target FROM (
  SELECT row_id, batch_id, coalesce(TRY_CAST(trim(target) AS DOUBLE), 1.0) AS t
  FROM prediction_template WHERE row_id <> 'row_id') GROUP BY row_id
