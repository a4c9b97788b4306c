SELECT metric, region_id, date, amount, file_id, released_on,
       count(DISTINCT file_id) OVER (PARTITION BY metric, region_id, date) AS file_count
FROM ($normalize_panel)
JOIN landed_files USING (file_id, metric)
WHERE region_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY metric, region_id, date ORDER BY released_on DESC, file_id DESC, amount DESC
) = 1
