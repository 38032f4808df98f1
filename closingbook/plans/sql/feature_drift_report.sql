WITH panel AS (
    SELECT * FROM auction_book WHERE seconds_in_bucket % 10 = 0 AND seconds_in_bucket BETWEEN 0 AND 540
    QUALIFY row_number() OVER (PARTITION BY stock_id, date_id, seconds_in_bucket ORDER BY published_at) = 1
),
feed AS (
    SELECT * FROM feed_ticks QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) = 1
),
long_panel AS (
    SELECT feature, CASE WHEN NOT isnan(x) THEN x END AS x
    FROM panel UNPIVOT INCLUDE NULLS (x FOR feature IN (imbalance_size, reference_price, matched_size, far_price, near_price, bid_price, bid_size, ask_price, ask_size, wap))
),
long_feed AS (
    SELECT date_id, feature, CASE WHEN NOT isnan(x) THEN x END AS x
    FROM feed UNPIVOT INCLUDE NULLS (x FOR feature IN (imbalance_size, reference_price, matched_size, far_price, near_price, bid_price, bid_size, ask_price, ask_size, wap))
),
edges AS (
    SELECT feature, quantile_disc(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e FROM long_panel GROUP BY feature
),
p AS (
    SELECT feature, b, count(x) FILTER (len(list_filter(e, lambda v: v < x)) = b) AS c, count(x) AS m,
           1 - count(x) / count(*) AS train_null_share
    FROM long_panel JOIN edges USING (feature), range(10) AS bins(b) GROUP BY feature, b
),
q AS (
    SELECT date_id, feature, b, count(x) FILTER (len(list_filter(e, lambda v: v < x)) = b) AS c, count(x) AS m,
           count(*) AS rows, 1 - count(x) / count(*) AS null_share
    FROM long_feed JOIN edges USING (feature), range(10) AS bins(b) GROUP BY date_id, feature, b
),
shares AS (
    SELECT date_id, feature, rows, null_share, train_null_share, p.m AS pm, q.m AS qm,
           (p.c + 1) / (p.m + 10) AS ps, (q.c + 1) / (q.m + 10) AS qs
    FROM q JOIN p USING (feature, b)
)
SELECT date_id, feature, any_value(rows) AS rows, any_value(null_share) AS null_share,
       any_value(train_null_share) AS train_null_share,
       CASE WHEN any_value(pm) > 0 AND any_value(qm) > 0 THEN sum((qs - ps) * ln(qs / ps)) END AS psi
FROM shares GROUP BY date_id, feature
