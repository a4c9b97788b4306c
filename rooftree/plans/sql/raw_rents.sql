SELECT * EXCLUDE (metric) RENAME (amount AS rent_value) FROM ($wide_values) WHERE metric = 'rent'
