SELECT stock_id, date_id, seconds_in_bucket,
       coalesce(reference_price, (bid_price + ask_price) / 2) AS reference_price,
       reference_price IS NULL AND (bid_price + ask_price) IS NOT NULL AS filled
FROM /*panel*/ p
