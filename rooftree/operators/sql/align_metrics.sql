SELECT homes.*, rents.rent_value
FROM ($stg_home_values) homes
LEFT JOIN ($stg_rents) rents USING (region_id, date)
