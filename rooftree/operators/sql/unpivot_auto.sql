SELECT region_id AS "RegionID", size_rank AS "SizeRank", region_name AS "RegionName",
       region_type AS "RegionType", state_name AS "StateName", metro AS "Metro", date, cell
FROM ($wide_cells)
WHERE metric = 'rent'
