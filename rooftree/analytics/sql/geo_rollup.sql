WITH zips AS MATERIALIZED (
    SELECT * FROM ($monthly_homes) JOIN region_directory USING (region_id) WHERE region_type = 'zip'
), placed (geo_level, area, date, value) AS (
    SELECT 'metro', metro_id::VARCHAR, date, value FROM zips
    UNION ALL SELECT 'state', state_name, date, value FROM zips
    UNION ALL SELECT 'nation', 'all', date, value FROM zips
)
SELECT geo_level, area, date, count(*) AS zip_count, avg(value) AS mean_value,
       median(value::DOUBLE) AS median_value, min(value) AS min_value, max(value) AS max_value
FROM placed
WHERE area IS NOT NULL
GROUP BY ALL
