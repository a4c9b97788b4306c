WITH pairs AS ($tier_pairs)
SELECT region_id, a.date AS first_month, z.date AS last_month,
       pow(z.dear / a.dear, 12 / (z.m - a.m)) - 1 AS top_annual_growth,
       pow(z.cheap / a.cheap, 12 / (z.m - a.m)) - 1 AS bottom_annual_growth,
       CASE sign(z.dear * a.cheap - z.cheap * a.dear) WHEN 1 THEN 'top' WHEN -1 THEN 'bottom' ELSE 'equal' END
           AS faster_tier
FROM (FROM pairs QUALIFY m = min(m) OVER (PARTITION BY region_id)) a
JOIN (FROM pairs QUALIFY m = max(m) OVER (PARTITION BY region_id)) z USING (region_id)
WHERE z.m - a.m >= 12
