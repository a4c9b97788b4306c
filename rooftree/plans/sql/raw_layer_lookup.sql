WITH raw AS MATERIALIZED ($wide_values), largest AS (
    SELECT metric, state_name FROM raw WHERE state_name IS NOT NULL GROUP BY metric, state_name
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY count(*) DESC, state_name) = 1
)
SELECT metric, 'latest_date' AS lookup, * EXCLUDE (metric) FROM raw QUALIFY date = max(date) OVER (PARTITION BY metric)
UNION ALL
SELECT metric, 'date_range', * EXCLUDE (metric) FROM raw WHERE year(date) = 2024
UNION ALL
SELECT metric, 'state_range', * EXCLUDE (metric) FROM raw SEMI JOIN largest USING (metric, state_name)
WHERE date BETWEEN '2019-07-01' AND '2020-06-30'
