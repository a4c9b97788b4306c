WITH headers AS ($classify_headers), cells AS ($scan_wide_csv),
ids AS (
    SELECT file_id, record_no,
           first(cell ORDER BY column_no) FILTER (header = 'RegionID') AS id,
           first(cell ORDER BY column_no) FILTER (header = 'SizeRank') AS rank,
           first(cell ORDER BY column_no) FILTER (header = 'RegionName') AS region_name,
           first(cell ORDER BY column_no) FILTER (header = 'RegionType') AS region_type,
           first(cell ORDER BY column_no) FILTER (header = 'StateName') AS state_name
    FROM cells
    GROUP BY ALL
)
SELECT file_id, metric,
       if(regexp_full_match(id, '[0-9]+'), try_cast(id AS BIGINT), NULL) AS region_id,
       if(regexp_full_match(rank, '[0-9]+'), try_cast(rank AS INT), NULL) AS size_rank,
       region_name, region_type, state_name, date, $cell_amount AS amount
FROM cells
JOIN headers USING (file_id, column_no)
JOIN ids USING (file_id, record_no)
JOIN landed_files USING (file_id)
WHERE role = 'month' AND amount IS NOT NULL
  AND file_id NOT IN (SELECT file_id FROM headers WHERE role = 'bad_month')
