WITH headers AS (
    SELECT file_id, column_no, text AS header FROM ($delivered_fields) WHERE record_no = 0
), judged AS (
    SELECT *, $header_date AS date,
           regexp_full_match(translate(header, '-/', ''), '[0-9]+') OR (length(header) >= 7 AND header[5] = '-')
               AS like_month
    FROM headers
)
SELECT file_id, column_no, header,
       CASE WHEN date IS NOT NULL THEN 'month' WHEN like_month THEN 'bad_month' ELSE 'id' END AS role,
       CASE
           WHEN like_month THEN NULL
           WHEN header = 'RegionID' THEN 'region_id'
           WHEN header = 'SizeRank' THEN 'size_rank'
           WHEN header = 'RegionName' THEN 'region_name'
           WHEN header = 'RegionType' THEN 'region_type'
           WHEN header = 'StateName' THEN 'state_name'
           ELSE header
       END AS standard_name,
       date
FROM judged
