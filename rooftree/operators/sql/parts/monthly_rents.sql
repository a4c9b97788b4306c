-- Each region's greatest positive rent per calendar month; m numbers the months.
SELECT region_id, last_day(date) AS date, year(date) * 12 + month(date) AS m,
       max(rent_value) AS value, (max(rent_value) * 100)::HUGEINT AS cents
FROM rent_history
WHERE region_id IS NOT NULL AND state_name IS NOT NULL AND date IS NOT NULL AND rent_value > 0
GROUP BY 1, 2, 3
