SELECT region_id, count(DISTINCT region_name)::INT AS name_count, count(DISTINCT region_type)::INT AS type_count,
       count(DISTINCT state_name)::INT AS state_count, bool_or(metric IS NULL) AS in_directory
FROM (FROM ($histories) UNION ALL BY NAME FROM region_directory)
WHERE region_id IS NOT NULL
GROUP BY region_id
HAVING count(metric) > 0 AND (greatest(name_count, type_count, state_count) > 1 OR NOT in_directory)
