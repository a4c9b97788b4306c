WITH staged AS ($stg_home_values)
SELECT 'state_range' AS lookup, *
FROM staged
WHERE state = (SELECT state FROM staged GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)
  AND date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'
UNION ALL
SELECT 'single_date', * FROM staged WHERE date = DATE '2024-12-31'
