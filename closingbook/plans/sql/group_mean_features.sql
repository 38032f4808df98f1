SELECT agency, sku, month,
  avg(volume) OVER (PARTITION BY month, sku) AS avg_volume_by_sku,
  avg(volume) OVER (PARTITION BY month, agency) AS avg_volume_by_agency
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY agency, sku, month ORDER BY volume DESC NULLS LAST,
      price_regular NULLS LAST, discount_in_percent NULLS LAST, industry_volume NULLS LAST, avg_max_temp NULLS LAST,
      avg_population NULLS LAST, avg_yearly_household_income NULLS LAST) AS rn_
  FROM (SELECT DISTINCT lower(trim(agency)) AS agency, lower(trim(sku)) AS sku, month, volume, price_regular,
        discount_in_percent, industry_volume, avg_max_temp, avg_population, avg_yearly_household_income
        FROM monthly_demand)) WHERE rn_ = 1) d
