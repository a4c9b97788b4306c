-- Complete rows only; zero, negative and repeated ones stay.
SELECT region_id, region_name, state_name AS state, date, rent_value
FROM rent_history
WHERE state_name IS NOT NULL AND date IS NOT NULL AND rent_value IS NOT NULL;
