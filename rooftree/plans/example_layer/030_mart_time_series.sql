-- One salted left join. A heavy key's homes are dealt down its grid and copied across it, and its rents the other
-- way round; every other key has a single cell. Rows are dealt by their place in the stored files, which is the same
-- when a task is rerun. The stated number of partitions keeps adaptive execution from merging the cells again.
WITH homes AS (
    SELECT /*+ BROADCAST(heavy_keys) */ *, int(monotonically_increasing_id() % nvl(downs, 1)) AS down
    FROM stg_home_values LEFT JOIN heavy_keys ON region_id <=> heavy_region AND date = heavy_date
), rents AS (
    SELECT /*+ BROADCAST(heavy_keys) */ *, int(monotonically_increasing_id() % nvl(acrosses, 1)) AS across
    FROM stg_rents LEFT JOIN heavy_keys ON region_id = heavy_region AND date = heavy_date
    WHERE region_id IS NOT NULL
), home_cells AS (
    SELECT /*+ REPARTITION(${spark.sql.shuffle.partitions}, region_id, date, down, across) */
           region_id, region_name, state, date, home_value, acrosses, down,
           explode(sequence(0, nvl(acrosses, 1) - 1)) AS across
    FROM homes
), rent_cells AS (
    SELECT /*+ REPARTITION(${spark.sql.shuffle.partitions}, region_id, date, down, across) */
           region_id, date, rent_value, across, explode(sequence(0, nvl(downs, 1) - 1)) AS down
    FROM rents
)
SELECT /*+ MERGE(rent_cells) */ region_id, region_name, state, date, home_value, rent_value,
       if(rent_value > 0, double(home_value) / double(rent_value * 12), NULL) AS price_to_rent_ratio
FROM home_cells LEFT JOIN rent_cells USING (region_id, date, down, across)
-- A home that was copied has rents for certain, so a copy that met none is no row of the mart.
WHERE nvl(acrosses, 1) = 1 OR rent_value IS NOT NULL;
