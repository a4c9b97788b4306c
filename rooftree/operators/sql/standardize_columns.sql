SELECT region_id, size_rank, region_name, region_type, state_name, metro AS "Metro", date, cell
FROM ($wide_cells)
WHERE metric = 'rent'
