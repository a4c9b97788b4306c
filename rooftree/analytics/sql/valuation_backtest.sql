WITH paired AS (
    SELECT region_id, date, m, homes.cents AS home, rents.cents AS rent
    FROM ($monthly_homes) homes JOIN ($monthly_rents) rents USING (region_id, date, m)
), ranked AS (
    SELECT *, 1 + 5 * (rank() OVER (PARTITION BY m ORDER BY home * 1000000000000000000000000 // rent) - 1)
                  // count(*) OVER (PARTITION BY m) AS quintile
    FROM paired
)
SELECT start.date, quintile::INT AS quintile, horizon_months, count(*) AS region_count,
       avg(start.home / (start.rent * 12)) AS mean_ratio,
       exp(avg(ln(later.home / start.home))) AS home_factor,
       exp(avg(ln(later.rent / start.rent))) AS rent_factor,
       avg((later.home < start.home)::INT) AS fell_share
FROM (SELECT *, unnest([12, 36, 60]) AS horizon_months FROM ranked) start
JOIN paired later ON later.region_id = start.region_id AND later.m = start.m + horizon_months
GROUP BY ALL
