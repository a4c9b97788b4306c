WITH near AS (
    SELECT event_id, region_id, value, datediff('month', start_date, date) AS shift
    FROM ($monthly_homes)
    LEFT JOIN region_directory regions USING (region_id)
    JOIN market_events events ON events.state_name IS NULL OR events.state_name = regions.state_name
    WHERE abs(shift) <= 12
)
SELECT event_id, region_id, count(*) FILTER (shift < 0)::INT AS months_before,
       count(*) FILTER (shift > 0)::INT AS months_after, avg(value) FILTER (shift < 0) AS mean_before,
       avg(value) FILTER (shift > 0) AS mean_after, mean_after / mean_before AS level_ratio
FROM near
GROUP BY 1, 2
HAVING months_before > 0 AND months_after > 0
