-- Complete rows only; zero, negative and repeated ones stay.
SELECT region_id, region_name, state_name AS state, date, home_value
FROM home_history
WHERE state_name IS NOT NULL AND date IS NOT NULL AND home_value IS NOT NULL;
