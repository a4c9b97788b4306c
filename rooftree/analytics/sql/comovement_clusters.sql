WITH RECURSIVE pairs AS MATERIALIZED ($comovement_pairs),
links (source, target) AS (SELECT region_a, region_b FROM pairs UNION ALL SELECT region_b, region_a FROM pairs),
reach AS (
    SELECT region_id, metro_id, region_id AS reached FROM region_directory WHERE metro_id IS NOT NULL
    UNION
    SELECT region_id, metro_id, target FROM reach JOIN links ON source = reached
)
SELECT region_id, metro_id, min(reached) AS cluster_id, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reach
GROUP BY region_id, metro_id
