WITH decembers AS (FROM ($tier_pairs) WHERE month(date) = 12)
SELECT state_name AS state, year(a.date)::INT AS calendar_year, count(*) AS region_count,
       median(a.dear / a.cheap) AS median_ratio, max(a.dear / a.cheap) AS max_ratio,
       avg((a.dear * b.cheap > b.dear * a.cheap)::INT) AS widening_share
FROM decembers a
JOIN region_directory USING (region_id)
LEFT JOIN decembers b ON a.region_id = b.region_id AND b.m = a.m - 12
WHERE state_name IS NOT NULL
GROUP BY 1, 2
