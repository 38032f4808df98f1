WITH d AS (SELECT date_id, row_number() OVER (ORDER BY date_id) - 1 AS g FROM (SELECT DISTINCT date_id FROM /*panel*/ p)),
c AS (SELECT count(*) AS gc, floor(count(*) / 6) AS t FROM d),
f AS (SELECT CAST(fold AS INTEGER) AS fold, d.date_id, d.g, c.gc - (5 - fold) * c.t AS s, c.t
      FROM d, c, range(5) r(fold))
SELECT fold, date_id, CASE WHEN g >= s AND g < s + t THEN 'test' ELSE 'train' END AS role
FROM f WHERE (g >= s AND g < s + t) OR g < s - 5
