WITH d AS (SELECT date_id, row_number() OVER (ORDER BY date_id) - 1 AS g FROM (SELECT DISTINCT date_id FROM /*panel*/ p)),
c AS (SELECT floor(count(*) / 5) AS f FROM d),
x AS (SELECT CAST(fold AS INTEGER) AS fold, d.date_id, d.g, fold * c.f AS a, fold * c.f + c.f AS b, c.f
      FROM d, c, range(5) r(fold)),
r AS (SELECT fold, date_id,
        CASE WHEN g >= b AND g < b + f THEN 'valid'
             WHEN fold = 4 AND g >= a AND g < b THEN 'train'
             WHEN fold < 4 AND ((g >= a AND g < b - 2) OR g >= b + f + 7) THEN 'train' END AS role
      FROM x)
SELECT * FROM r WHERE role IS NOT NULL
