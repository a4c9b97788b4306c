WITH panels AS (
    SELECT 'home' AS metric, column_name, (SELECT count(*) FROM home_wide) AS row_count FROM (DESCRIBE home_wide)
    UNION ALL
    SELECT 'rent', column_name, (SELECT count(*) FROM rent_wide) FROM (DESCRIBE rent_wide)
), headers AS (
    SELECT *, try_strptime(column_name, 'm_%Y_%m_%d')::DATE AS date FROM panels
)
SELECT metric, row_count, count(*)::INT AS column_count, count(date)::INT AS month_count,
       min(date) AS first_month, max(date) AS last_month,
       (SELECT count(*) FROM ($wide_cells) cells WHERE cells.metric = headers.metric AND NOT $cell_is_missing)
           AS filled_cells
FROM headers
GROUP BY metric, row_count
