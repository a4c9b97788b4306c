SELECT metric || '_history' AS table_name, region_id, date, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM ($histories)
WHERE region_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
