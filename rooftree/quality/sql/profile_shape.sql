SELECT 'home_wide' AS table_name, count(*) AS row_count,
       (SELECT count(*)::INT FROM (DESCRIBE home_wide)) AS column_count
FROM home_wide
UNION ALL SELECT 'rent_wide', count(*), (SELECT count(*)::INT FROM (DESCRIBE rent_wide)) FROM rent_wide
UNION ALL SELECT table_name, rows_loaded, 7 FROM ($local_raw_load)
