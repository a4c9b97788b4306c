SELECT * EXCLUDE (metric) RENAME (amount AS home_value) FROM ($wide_values) WHERE metric = 'home'
