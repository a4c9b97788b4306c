WITH homes AS ($monthly_homes),
regions AS (
    SELECT region_id, map(list(m), list(value::VARCHAR)) AS by_month,
           (SELECT list(DISTINCT m ORDER BY m) FROM homes) AS header
    FROM homes
    GROUP BY region_id
)
SELECT region_id, cardinality(by_month)::INT AS filled,
       array_to_string([coalesce(by_month[m], '') FOR m IN header], ',') AS cells
FROM regions
