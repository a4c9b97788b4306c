SELECT file_name, metric, region_id, state_name, date, amount
FROM ($normalize_panel)
JOIN (SELECT file_name, min(file_id) AS file_id FROM landed_files GROUP BY file_name, metric, csv_text)
    USING (file_id)
