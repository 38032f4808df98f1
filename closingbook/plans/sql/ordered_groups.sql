SELECT date_id, CAST(row_number() OVER (ORDER BY date_id) - 1 AS INTEGER) AS group_index, count_star AS rows
FROM (SELECT date_id, count(*) AS count_star FROM /*panel*/ p GROUP BY date_id)
