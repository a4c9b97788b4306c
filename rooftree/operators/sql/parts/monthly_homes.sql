-- Each region's greatest positive home value per calendar month; m numbers the months.
SELECT region_id, last_day(date) AS date, year(date) * 12 + month(date) AS m,
       max(home_value) AS value, (max(home_value) * 100)::HUGEINT AS cents
FROM home_history
WHERE region_id IS NOT NULL AND state_name IS NOT NULL AND date IS NOT NULL AND home_value > 0
GROUP BY 1, 2, 3
