WITH monthly AS ($monthly_metrics),
ratios AS (
    SELECT a.metric, a.region_id, a.date, a.cents / sum(b.cents / if(abs(a.m - b.m) = 6, 24, 12)) AS ratio
    FROM monthly a
    JOIN monthly b ON a.metric = b.metric AND a.region_id = b.region_id AND b.m BETWEEN a.m - 6 AND a.m + 6
    GROUP BY a.metric, a.region_id, a.date, a.cents
    HAVING count(*) = 13
)
SELECT metric, region_id, month(date)::INT AS month_of_year, count(*)::INT AS year_count,
       avg(ratio) / avg(avg(ratio)) OVER series AS seasonal_factor
FROM ratios
GROUP BY 1, 2, 3
WINDOW series AS (PARTITION BY metric, region_id)
QUALIFY count(*) OVER series = 12
