SELECT region_id, year(date)::INT AS calendar_year,
       count(homes.value)::INT AS home_months, count(rents.value)::INT AS rent_months,
       avg(homes.value) AS mean_home_value, avg(rents.value) AS mean_rent,
       arg_max(homes.value, homes.m) AS closing_home_value, avg(homes.cents / (rents.cents * 12)) AS mean_ratio
FROM ($monthly_homes) homes
FULL JOIN ($monthly_rents) rents USING (region_id, date)
GROUP BY ALL
