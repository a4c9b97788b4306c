WITH changes AS (FROM ($monthly_changes) WHERE quotient IS NOT NULL),
leads AS (
    SELECT homes.region_id, (rents.m - homes.m)::INT AS lead_months, count(*)::INT AS pair_count,
           corr(homes.quotient - 1, rents.quotient - 1) AS correlation
    FROM (FROM changes WHERE metric = 'home') homes
    JOIN (FROM changes WHERE metric = 'rent') rents
      ON homes.region_id = rents.region_id AND rents.m BETWEEN homes.m AND homes.m + 12
    GROUP BY 1, 2
    HAVING count(*) >= 24
       AND min(homes.quotient) < max(homes.quotient) AND min(rents.quotient) < max(rents.quotient)
)
SELECT leads.*, lead_months = min(if(correlation > highest - 1e-12, lead_months, NULL)) OVER region AS is_best
FROM leads
JOIN (SELECT region_id, max(correlation) AS highest FROM leads GROUP BY ALL) USING (region_id)
WINDOW region AS (PARTITION BY region_id)
