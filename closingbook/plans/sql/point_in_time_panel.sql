WITH book AS (
    SELECT *, date_trunc('day', min(published_at) OVER (PARTITION BY date_id)) + INTERVAL 57000 SECOND AS opened
    FROM auction_book
),
ticks AS (
    SELECT stock_id, date_id, opened, unnest(range(0, 550, 10)) AS t
    FROM (SELECT DISTINCT stock_id, date_id, opened FROM book)
),
labels AS (
    SELECT stock_id, date_id, seconds_in_bucket AS t, arg_min(coalesce(target, 'NaN'::DOUBLE), published_at) AS target
    FROM auction_book GROUP BY ALL
),
known AS (
    SELECT k.stock_id, k.date_id, k.t, b.* EXCLUDE (stock_id, date_id, target)
    FROM ticks k LEFT JOIN book b
        ON b.stock_id = k.stock_id AND b.date_id = k.date_id AND b.seconds_in_bucket <= k.t
        AND b.published_at < k.opened + to_seconds(k.t + 10)
    QUALIFY row_number() OVER (PARTITION BY k.stock_id, k.date_id, k.t
                               ORDER BY b.seconds_in_bucket DESC NULLS LAST, b.published_at DESC) = 1
)
SELECT stock_id, date_id, t::INTEGER AS seconds_in_bucket, seconds_in_bucket AS src_second, published_at,
       imbalance_size, imbalance_buy_sell_flag, reference_price, matched_size, far_price, near_price,
       bid_price, bid_size, ask_price, ask_size, wap, target
FROM known LEFT JOIN labels USING (stock_id, date_id, t)
