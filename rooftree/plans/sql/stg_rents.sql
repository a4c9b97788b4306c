SELECT * EXCLUDE (metric) RENAME (value AS rent_value) FROM ($staged) WHERE metric = 'rent'
