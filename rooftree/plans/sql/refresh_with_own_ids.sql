WITH home_history AS MATERIALIZED ($raw_home_values), rent_history AS MATERIALIZED ($raw_rents), stored AS (
    SELECT if(metric = 'home', 'raw_home_values', 'raw_rents') AS table_name, region_id,
           nullif(metro, '') AS area_code, nullif(county_name, '') AS county_name, date, amount
    FROM ($wide_cells) WHERE amount IS NOT NULL
    UNION ALL SELECT 'stg_home_values', region_id, NULL, NULL, date, home_value FROM ($stg_home_values)
    UNION ALL SELECT 'stg_rents', region_id, NULL, NULL, date, rent_value FROM ($stg_rents)
    UNION ALL SELECT 'mart_time_series', region_id, NULL, NULL, date, home_value FROM ($mart_time_series)
    UNION ALL SELECT 'mart_growth', region_id, NULL, NULL, date, home_value FROM ($mart_growth)
)
SELECT table_name, region_id, area_code, county_name, count(*) AS row_count, min(date) AS min_date,
       max(date) AS max_date, sum(amount) AS value_sum
FROM stored
GROUP BY ALL
