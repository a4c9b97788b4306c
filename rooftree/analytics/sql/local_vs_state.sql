SELECT region_id, date, state_name AS state, region_type, growth, median(growth) OVER peers AS state_growth,
       growth - median(growth) OVER peers AS excess_growth, count(*) OVER peers AS peer_count
FROM ($yearly_growths)
JOIN region_directory USING (region_id)
WHERE metric = 'home' AND state_name IS NOT NULL AND region_type IS NOT NULL
WINDOW peers AS (PARTITION BY date, state_name, region_type)
