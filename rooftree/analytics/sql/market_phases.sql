WITH phased AS (
    SELECT region_id, date, m, growth,
           CASE
               WHEN 50 * cents < 49 * year_ago THEN 'decline'
               WHEN 50 * cents <= 51 * year_ago THEN 'stagnation'
               WHEN peak > value THEN 'recovery'
               ELSE 'growth'
           END AS phase
    FROM (FROM ($yearly_growths) WHERE metric = 'home')
    NATURAL JOIN ($running_peaks)
)
SELECT region_id, min(date) AS start_month, max(date) AS end_month, phase, count(*)::INT AS month_count,
       avg(growth) AS mean_growth, count(*) >= 12 AS sustained
FROM (SELECT *, m - row_number() OVER (PARTITION BY region_id, phase ORDER BY m) AS run FROM phased)
GROUP BY region_id, phase, run
