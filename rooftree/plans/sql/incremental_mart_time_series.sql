WITH updated AS ($updated_staging)
SELECT region_id, homes.state, date, homes.value AS home_value, rents.value AS rent_value,
       if(rents.value > 0, homes.value / (rents.value * 12), NULL) AS price_to_rent_ratio
FROM (FROM updated WHERE metric = 'home') homes
LEFT JOIN (FROM updated WHERE metric = 'rent') rents USING (region_id, date)
