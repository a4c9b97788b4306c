WITH headers AS (
    SELECT 'home' AS metric, row_number() OVER ()::INT AS column_no, column_name FROM (DESCRIBE home_wide)
    UNION ALL
    SELECT 'rent', row_number() OVER ()::INT, column_name FROM (DESCRIBE rent_wide)
), cells AS (
    UNPIVOT (
        SELECT 'home' AS metric, COLUMNS(*)::VARCHAR FROM home_wide
        UNION ALL BY NAME
        SELECT 'rent' AS metric, COLUMNS(*)::VARCHAR FROM rent_wide
    ) ON COLUMNS(* EXCLUDE (metric)) INTO NAME column_name VALUE cell
)
SELECT metric, column_no, column_name, count(cell) AS filled, count(DISTINCT cell) AS distinct_values,
       coalesce(sum(length(cell)), 0)::BIGINT AS total_length
FROM headers
LEFT JOIN cells USING (metric, column_name)
GROUP BY ALL
