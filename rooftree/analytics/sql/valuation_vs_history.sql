WITH ratios AS (
    SELECT region_id, date, m, homes.cents / (rents.cents * 12) AS ratio
    FROM ($monthly_homes) homes
    JOIN ($monthly_rents) rents USING (region_id, date, m)
)
SELECT a.region_id, a.date, a.ratio AS price_to_rent_ratio, count(b.m)::INT AS history_months,
       if(history_months >= 24, avg(b.ratio), NULL) AS history_mean, a.ratio / history_mean AS relative_level,
       if(min(b.ratio) < max(b.ratio), (a.ratio - history_mean) / stddev_samp(b.ratio), NULL) AS z_score
FROM ratios a
LEFT JOIN ratios b ON a.region_id = b.region_id AND b.m BETWEEN a.m - 60 AND a.m - 1
GROUP BY 1, 2, 3
