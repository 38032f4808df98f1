WITH l AS (SELECT * FROM /*panel*/ p WHERE target IS NOT NULL)
SELECT stock_id, date_id, seconds_in_bucket, 'largest' AS direction, target FROM l
WHERE target IN (SELECT target FROM l ORDER BY target DESC LIMIT 5)
UNION ALL
SELECT stock_id, date_id, seconds_in_bucket, 'smallest' AS direction, target FROM l
WHERE target IN (SELECT target FROM l ORDER BY target ASC LIMIT 5)
