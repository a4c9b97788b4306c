-- The keys whose join would read or make too many rows for one task, each with a grid of tasks to share it:
-- `downs` slices of its homes by `acrosses` slices of its rents. Only regions with many rows can hold one.
-- The limits bound what is broadcast. Further keys are joined the ordinary way, with the same result.
WITH keys AS (
    SELECT region_id, date, true AS is_home FROM stg_home_values
    UNION ALL
    SELECT region_id, date, false FROM stg_rents WHERE region_id IS NOT NULL
), suspects AS (
    SELECT region_id AS suspect, greatest(count_if(is_home), 1D) * greatest(count_if(NOT is_home), 1D) AS work
    FROM keys GROUP BY region_id HAVING work > 100000 ORDER BY work DESC LIMIT 10000
), sizes AS (
    SELECT /*+ BROADCAST(suspects) */ region_id, date,
           greatest(count_if(is_home), 1D) AS homes, greatest(count_if(NOT is_home), 1D) AS rents
    FROM keys LEFT SEMI JOIN suspects ON region_id <=> suspect
    GROUP BY region_id, date
), grids AS (
    SELECT *, least(ceil(homes * rents / 100000), 16 * ${spark.sql.shuffle.partitions}) AS cells,
           int(least(greatest(round(sqrt(cells * homes / rents)), 1), cells)) AS downs
    FROM sizes
)
SELECT region_id AS heavy_region, date AS heavy_date, downs, int(ceil(cells / downs)) AS acrosses
FROM grids WHERE cells > 1 ORDER BY cells DESC LIMIT 10000;
