SELECT * EXCLUDE (size_rank, region_type) RENAME (state_name AS state) FROM home_history
