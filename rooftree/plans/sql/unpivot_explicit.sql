WITH cells AS ($scan_wide_csv),
dated AS (
    SELECT *,
           if(regexp_full_match(header, '[A-Za-z]{3} \d{4}'), try_strptime(header, '%b %Y')::DATE, $header_date)
               AS date
    FROM cells
    WHERE coalesce(header, '')
          NOT IN ('RegionID', 'SizeRank', 'RegionName', 'RegionType', 'StateName', 'Metro', 'Area-Code')
), ids AS (
    SELECT file_id, record_no,
           first(cell ORDER BY column_no) FILTER (header = 'RegionID') AS id,
           first(cell ORDER BY column_no) FILTER (header = 'Metro') AS metro,
           first(cell ORDER BY column_no) FILTER (header = 'Area-Code') AS area_code
    FROM cells
    GROUP BY ALL
)
SELECT file_id, if(regexp_full_match(id, '[0-9]+'), try_cast(id AS BIGINT), NULL) AS region_id,
       metro, area_code, date, $cell_amount AS amount
FROM dated
JOIN ids USING (file_id, record_no)
WHERE amount IS NOT NULL AND file_id NOT IN (SELECT file_id FROM dated WHERE date IS NULL)
