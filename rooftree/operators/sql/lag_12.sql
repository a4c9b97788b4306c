SELECT *, lag(home_value, 12) OVER region AS home_value_last_year
FROM ($stg_home_values)
WINDOW region AS (PARTITION BY region_id ORDER BY date, home_value, state, region_name NULLS FIRST)
