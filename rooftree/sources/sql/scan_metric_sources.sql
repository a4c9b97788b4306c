SELECT metric, region_id::VARCHAR AS "RegionID", size_rank::VARCHAR AS "SizeRank",
       nullif(region_name, '') AS "RegionName", nullif(region_type, '') AS "RegionType",
       nullif(state_name, '') AS "StateName", nullif(metro, '') AS "Metro", nullif(county_name, '') AS "CountyName",
       date, nullif(cell, '') AS cell
FROM ($wide_cells)
