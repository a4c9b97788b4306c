WITH tiers AS ($monthly_tiers),
growths AS (
    SELECT a.*, a.cents / b.cents - 1 AS growth
    FROM tiers a
    LEFT JOIN tiers b ON a.region_id = b.region_id AND a.tier = b.tier AND b.m = a.m - 12
)
SELECT region_id, date, dear.value AS top_value, cheap.value AS bottom_value,
       (dear.value - cheap.value)::DECIMAL(12, 2) AS tier_gap, dear.cents / cheap.cents AS tier_ratio,
       dear.growth AS top_growth, cheap.growth AS bottom_growth
FROM (FROM growths WHERE tier = 'top') dear
JOIN (FROM growths WHERE tier = 'bottom') cheap USING (region_id, date)
