WITH pressed AS (
    SELECT *, m - row_number() OVER (PARTITION BY region_id ORDER BY m) AS run
    FROM ($compared_growths)
    WHERE homes_faster AND home_growth > 0
)
SELECT region_id, min(date) AS start_month, max(date) AS end_month, count(*)::INT AS month_count,
       avg(growth_gap) AS mean_gap, max(growth_gap) AS peak_gap, arg_max(ratio, m) AS end_ratio
FROM pressed
GROUP BY region_id, run
HAVING count(*) >= 6
