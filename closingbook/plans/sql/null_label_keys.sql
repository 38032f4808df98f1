SELECT stock_id, date_id, count_if(target IS NULL) AS null_rows, count(*) AS rows
FROM /*panel*/ p GROUP BY stock_id, date_id HAVING count_if(target IS NULL) > 0
