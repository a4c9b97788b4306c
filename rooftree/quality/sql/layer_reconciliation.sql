WITH partners AS (
    SELECT if(metric = 'home', 'rent', 'home') AS metric, region_id, date, count(*) AS matches
    FROM ($staged)
    GROUP BY 1, 2, 3
)
SELECT metric,
       CASE
           WHEN state_name IS NULL THEN 'null_state'
           WHEN value IS NULL THEN 'null_value'
           WHEN date IS NULL THEN 'null_date'
           WHEN matches IS NULL THEN 'unmatched'
           WHEN matches = 1 THEN 'matched_once'
           ELSE 'matched_many'
       END AS outcome,
       count(*) AS row_count, count(DISTINCT region_id) AS region_count, sum(value) AS value_sum
FROM ($histories)
LEFT JOIN partners USING (metric, region_id, date)
GROUP BY ALL
