SELECT * FROM ($standardize_columns) WHERE NOT $cell_is_missing
