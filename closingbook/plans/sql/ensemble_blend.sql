SELECT *, (p1 + p2) / 32 + p3 / 16 + p4 / 8 + p5 / 4 + p6 / 2 AS blend FROM (
SELECT stock_id, date_id, seconds_in_bucket,
  CASE WHEN wap IS NOT NULL AND lag(wap, 1) OVER s IS NOT NULL AND lag(wap, 1) OVER s <> 0 THEN (wap / lag(wap, 1) OVER s - 1) * 10000 ELSE 0.0 END AS p1,
  CASE WHEN wap IS NOT NULL AND lag(wap, 2) OVER s IS NOT NULL AND lag(wap, 2) OVER s <> 0 THEN (wap / lag(wap, 2) OVER s - 1) * 10000 ELSE 0.0 END AS p2,
  CASE WHEN wap IS NOT NULL AND lag(wap, 3) OVER s IS NOT NULL AND lag(wap, 3) OVER s <> 0 THEN (wap / lag(wap, 3) OVER s - 1) * 10000 ELSE 0.0 END AS p3,
  CASE WHEN wap IS NOT NULL AND lag(wap, 4) OVER s IS NOT NULL AND lag(wap, 4) OVER s <> 0 THEN (wap / lag(wap, 4) OVER s - 1) * 10000 ELSE 0.0 END AS p4,
  CASE WHEN wap IS NOT NULL AND lag(wap, 5) OVER s IS NOT NULL AND lag(wap, 5) OVER s <> 0 THEN (wap / lag(wap, 5) OVER s - 1) * 10000 ELSE 0.0 END AS p5,
  CASE WHEN wap IS NOT NULL AND lag(wap, 6) OVER s IS NOT NULL AND lag(wap, 6) OVER s <> 0 THEN (wap / lag(wap, 6) OVER s - 1) * 10000 ELSE 0.0 END AS p6
FROM /*panel*/ p
WINDOW s AS (PARTITION BY stock_id, date_id ORDER BY seconds_in_bucket))
