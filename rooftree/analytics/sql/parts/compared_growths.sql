-- The regions and months in which both metrics have a yearly growth.
WITH growths AS ($yearly_growths)
SELECT region_id, date, homes.growth AS home_growth, rents.growth AS rent_growth,
       homes.growth - rents.growth AS growth_gap, homes.exact_order > rents.exact_order AS homes_faster,
       m, homes.cents / (rents.cents * 12) AS ratio
FROM (FROM growths WHERE metric = 'home') homes
JOIN (FROM growths WHERE metric = 'rent') rents USING (region_id, date, m)
