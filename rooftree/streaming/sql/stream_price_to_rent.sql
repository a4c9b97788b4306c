WITH standing AS (FROM ($winning_updates) WHERE amount IS NOT NULL AND state_name IS NOT NULL)
SELECT region_id, date, homes.state_name AS state, homes.amount AS home_value, rents.amount AS rent_value,
       if(rents.amount > 0, homes.amount / (rents.amount * 12), NULL) AS price_to_rent_ratio
FROM (FROM standing WHERE metric = 'home') homes
LEFT JOIN (FROM standing WHERE metric = 'rent') rents USING (region_id, date)
