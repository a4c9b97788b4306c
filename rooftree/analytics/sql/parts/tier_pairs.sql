-- The cents of both price tiers, in the months that have both.
WITH tiers AS ($monthly_tiers)
SELECT region_id, date, m, a.cents AS dear, b.cents AS cheap
FROM (FROM tiers WHERE tier = 'top') a
JOIN (FROM tiers WHERE tier = 'bottom') b USING (region_id, date, m)
