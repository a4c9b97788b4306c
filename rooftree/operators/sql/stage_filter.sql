SELECT * FROM home_history WHERE state_name IS NOT NULL AND date IS NOT NULL AND home_value IS NOT NULL
