SELECT split, count(*) AS n, avg(abs(target)) AS mae_zero, avg(abs(target - 1)) AS mae_one FROM (
  SELECT target, CASE WHEN row_number() OVER (ORDER BY date_id, seconds_in_bucket, stock_id)
                      <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
  FROM /*panel*/ p WHERE target IS NOT NULL) GROUP BY split
