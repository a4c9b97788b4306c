SELECT * FROM rent_history
UNION ALL BY NAME
SELECT date, amount AS rent_value, state_name, region_id FROM value_updates WHERE metric = 'rent'
