SELECT metric, region_id, date, cell, if($cell_is_number, 'overflow', 'not_a_number') AS reason
FROM ($wide_cells)
WHERE amount IS NULL AND NOT $cell_is_missing
