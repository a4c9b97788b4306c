WITH sums AS (
    SELECT region_id, date, m, sum(cents) OVER quarter AS short_sum, sum(cents) OVER whole_year AS long_sum
    FROM ($monthly_homes)
    WINDOW quarter AS (PARTITION BY region_id ORDER BY m RANGE 2 PRECEDING),
           whole_year AS (PARTITION BY region_id ORDER BY m RANGE 11 PRECEDING)
    QUALIFY count(*) OVER whole_year = 12
), directed AS (
    SELECT *, ['down', 'flat', 'up'][sign(4 * short_sum - long_sum) + 2] AS direction FROM sums
)
SELECT a.region_id, a.date, a.short_sum / 300 AS short_mean, a.long_sum / 1200 AS long_mean,
       short_mean / long_mean AS momentum, a.direction, coalesce(a.direction <> b.direction, false) AS turned
FROM directed a
LEFT JOIN directed b ON a.region_id = b.region_id AND b.m = a.m - 1
