SELECT homes.region_id, homes.date, homes.value AS home_value, max(rents.date) AS rent_month,
       arg_max(rents.value, rents.m) AS rent_value, homes.value / (rent_value * 12) AS price_to_rent_ratio
FROM ($monthly_homes) homes
LEFT JOIN ($monthly_rents) rents ON homes.region_id = rents.region_id AND rents.m BETWEEN homes.m - 3 AND homes.m
GROUP BY 1, 2, 3
