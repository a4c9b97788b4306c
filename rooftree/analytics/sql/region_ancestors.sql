WITH RECURSIVE walk AS (
    SELECT region_id, region_id AS ancestor_id, region_type, parent_id, [region_id] AS visited
    FROM region_directory
    UNION ALL
    SELECT walk.region_id, up.region_id, up.region_type, up.parent_id, list_append(visited, up.region_id)
    FROM walk
    JOIN region_directory up ON up.region_id = walk.parent_id
    WHERE NOT list_contains(visited, up.region_id)
)
SELECT region_id, ancestor_id, (len(visited) - 1)::INT AS distance, region_type AS ancestor_type,
       parent_id IS NULL AS is_root
FROM walk
WHERE len(visited) > 1
