-- The raw rows that both panels give.
SELECT metric, region_id, size_rank, nullif(region_name, '') AS region_name,
       nullif(region_type, '') AS region_type, nullif(state_name, '') AS state_name, date, amount
FROM ($wide_cells)
WHERE amount IS NOT NULL
