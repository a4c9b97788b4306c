WITH zips AS (
    SELECT date, value::DOUBLE AS x,
           avg(value::DOUBLE) OVER (PARTITION BY date, state_name, metro_id) AS area,
           avg(value::DOUBLE) OVER (PARTITION BY date, state_name) AS state,
           avg(value::DOUBLE) OVER (PARTITION BY date) AS nation
    FROM ($monthly_homes) JOIN region_directory USING (region_id)
    WHERE region_type = 'zip' AND state_name IS NOT NULL
)
SELECT date, count(*) AS zip_count,
       avg(x / nation * ln(x / nation)) AS theil_index,
       avg(x / nation * ln(state / nation)) AS between_states,
       avg(x / nation * ln(area / state)) AS between_metros,
       avg(x / nation * ln(x / area)) AS within_metros
FROM zips
GROUP BY date
