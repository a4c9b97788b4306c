WITH report AS MATERIALIZED ($full_refresh)
SELECT 'extract_home' AS task, 1 AS finished_in_run, count(*) AS row_count FROM home_wide
UNION ALL
SELECT 'extract_rent', 1, count(*) FROM rent_wide
UNION ALL
SELECT CASE
           WHEN table_name = 'raw_home_values' THEN 'load_home'
           WHEN table_name = 'raw_rents' THEN 'load_rent'
           WHEN table_name LIKE 'stg%' THEN 'staging'
           ELSE 'marts'
       END,
       if(table_name LIKE 'raw%', 1, 2),
       sum(observed)::BIGINT
FROM report
WHERE check_name = 'row_count'
GROUP BY ALL
UNION ALL
SELECT 'quality', 2, count(*) FROM report
