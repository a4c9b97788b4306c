SELECT metric, region_id, date, value AS amount, seasonal_factor, value / seasonal_factor AS adjusted_amount
FROM (SELECT *, month(date) AS month_of_year FROM ($monthly_metrics))
LEFT JOIN ($seasonal_index) USING (metric, region_id, month_of_year)
