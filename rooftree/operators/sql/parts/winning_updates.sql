-- The update that holds for each metric, region and date.
SELECT * FROM ($valid_updates)
QUALIFY row_number() OVER (PARTITION BY metric, region_id, date ORDER BY published_at DESC, update_id DESC) = 1
