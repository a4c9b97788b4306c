SELECT state_name AS state, year(date)::INT AS calendar_year, count(DISTINCT region_id) AS region_count,
       count(homes.m + rents.m) AS both_months, count(*) - count(rents.m) AS home_only_months,
       count(*) - count(homes.m) AS rent_only_months, both_months / nullif(count(homes.m), 0) AS rent_coverage
FROM ($monthly_homes) homes
FULL JOIN ($monthly_rents) rents USING (region_id, date)
JOIN region_directory USING (region_id)
WHERE state_name IS NOT NULL
GROUP BY 1, 2
