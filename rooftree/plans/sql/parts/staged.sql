-- The staged rows of both metrics.
SELECT metric, region_id, region_name, state_name AS state, date, value
FROM ($histories)
WHERE state_name IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
