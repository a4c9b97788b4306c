SELECT * EXCLUDE (metric) RENAME (value AS home_value) FROM ($staged) WHERE metric = 'home'
