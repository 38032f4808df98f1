-- Names without case and outer white space; rows of one key merge to each column's largest value.
WITH d AS (
    SELECT lower(regexp_replace(agency, '^\s+|\s+$', '', 'g')) AS agency, lower(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku, month,
           max(CASE WHEN NOT isnan(volume) THEN volume END) AS volume,
           max(CASE WHEN NOT isnan(price_regular) THEN price_regular END) AS price_regular,
           max(CASE WHEN NOT isnan(discount_in_percent) THEN discount_in_percent END) AS discount_in_percent,
           max(CASE WHEN NOT isnan(industry_volume) THEN industry_volume END) AS industry_volume,
           max(CASE WHEN NOT isnan(avg_max_temp) THEN avg_max_temp END) AS avg_max_temp,
           max(CASE WHEN NOT isnan(avg_population) THEN avg_population END) AS avg_population,
           max(CASE WHEN NOT isnan(avg_yearly_household_income) THEN avg_yearly_household_income END) AS avg_yearly_household_income
    FROM monthly_demand GROUP BY 1, 2, 3
), m AS (
    SELECT lower(regexp_replace(agency, '^\s+|\s+$', '', 'g')) AS agency, month,
           max(CASE WHEN NOT isnan(soda_volume) THEN soda_volume END) AS soda_volume,
           list_filter([
               CASE WHEN max(easter_day) = 1 THEN 'easter_day' END, CASE WHEN max(good_friday) = 1 THEN 'good_friday' END,
               CASE WHEN max(new_year) = 1 THEN 'new_year' END, CASE WHEN max(christmas) = 1 THEN 'christmas' END,
               CASE WHEN max(labor_day) = 1 THEN 'labor_day' END, CASE WHEN max(independence_day) = 1 THEN 'independence_day' END,
               CASE WHEN max(revolution_day_memorial) = 1 THEN 'revolution_day_memorial' END,
               CASE WHEN max(regional_games) = 1 THEN 'regional_games' END, CASE WHEN max(youth_world_cup) = 1 THEN 'youth_world_cup' END,
               CASE WHEN max(football_gold_cup) = 1 THEN 'football_gold_cup' END, CASE WHEN max(beer_capital) = 1 THEN 'beer_capital' END,
               CASE WHEN max(music_fest) = 1 THEN 'music_fest' END], lambda x: x IS NOT NULL) AS special_days
    FROM market_months GROUP BY 1, 2
)
SELECT d.agency, d.sku, d.month,
       CAST(date_diff('month', (SELECT min(month) FROM d), d.month) AS INTEGER) AS time_idx,
       CAST(month(d.month) AS VARCHAR) AS month_label, volume,
       CASE WHEN volume >= 0 THEN ln(volume + 1e-8) END AS log_volume,
       price_regular, discount_in_percent, industry_volume, soda_volume, avg_max_temp, avg_population, avg_yearly_household_income,
       avg(volume) OVER (PARTITION BY d.month, d.sku) AS avg_volume_by_sku,
       avg(volume) OVER (PARTITION BY d.month, d.agency) AS avg_volume_by_agency, special_days
FROM d LEFT JOIN m ON d.agency = m.agency AND d.month = m.month
