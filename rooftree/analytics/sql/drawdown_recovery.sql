WITH months AS ($running_peaks),
highs AS (
    SELECT region_id, date AS peak_month, value AS peak_value,
           lead(date) OVER (PARTITION BY region_id ORDER BY m) AS recovery_month
    FROM months
    WHERE peak IS NULL OR value >= peak
)
SELECT months.region_id, peak_month, peak_value, first(date ORDER BY value, m) AS trough_month,
       min(value) AS trough_value, 1 - min(value) / peak_value AS depth, recovery_month,
       datediff('month', peak_month, recovery_month)::INT AS months_to_recover
FROM months
ASOF JOIN highs ON months.region_id = highs.region_id AND months.date >= highs.peak_month
GROUP BY months.region_id, peak_month, peak_value, recovery_month
HAVING min(value) * 20 <= peak_value * 19
