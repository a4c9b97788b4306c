SELECT region_id, state, date, value AS home_value,
       lag(value, 12) OVER (PARTITION BY region_id ORDER BY date, value, state) AS home_value_last_year,
       if(home_value_last_year > 0, (value - home_value_last_year) / home_value_last_year, NULL) AS home_value_yoy
FROM ($updated_staging)
WHERE metric = 'home'
