WITH changes AS (
    SELECT region_id, metro_id, m, quotient - 1 AS change
    FROM ($monthly_changes)
    JOIN region_directory USING (region_id)
    WHERE metric = 'home' AND quotient IS NOT NULL
)
SELECT a.region_id AS region_a, b.region_id AS region_b, metro_id, count(*)::INT AS shared_months,
       corr(a.change, b.change) AS correlation
FROM changes a
JOIN changes b USING (metro_id, m)
WHERE a.region_id < b.region_id
GROUP BY 1, 2, 3
HAVING count(*) >= 36 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change) AND correlation >= 0.95
