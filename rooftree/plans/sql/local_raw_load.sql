SELECT 'raw_home_values' AS table_name, count(*) AS rows_loaded FROM ($raw_home_values)
UNION ALL
SELECT 'raw_rents', count(*) FROM ($raw_rents)
