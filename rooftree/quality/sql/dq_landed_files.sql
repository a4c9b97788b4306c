WITH headers AS (
    SELECT file_id, count(*) AS fields, count(*) FILTER (role = 'bad_month') AS bad
    FROM ($classify_headers)
    GROUP BY ALL
), records AS (
    SELECT file_id, count(*) AS total, count(*) FILTER (width > fields) AS overlong
    FROM ($delivered_fields)
    JOIN headers USING (file_id)
    WHERE record_no > 0 AND column_no = 1
    GROUP BY ALL
), loaded AS (
    SELECT file_id, count(*) AS valid, count(*) FILTER (amount < 0) AS negative,
           count(*) FILTER (state_name IS NULL) AS stateless
    FROM ($normalize_panel)
    GROUP BY ALL
)
SELECT file_id, coalesce(total, 0) AS record_count, coalesce(overlong, 0) AS overlong_records,
       coalesce(fields, 0)::INT AS column_count, coalesce(bad, 0)::INT AS bad_headers,
       coalesce(valid, 0) AS long_rows, coalesce(negative, 0) AS negative_rows,
       coalesce(stateless, 0) AS stateless_rows,
       CASE
           WHEN long_rows = 0 OR negative_rows > 0 THEN 'fail'
           WHEN overlong_records > 0 OR stateless_rows > 0 THEN 'warn'
           ELSE 'pass'
       END AS status
FROM landed_files
LEFT JOIN headers USING (file_id)
LEFT JOIN records USING (file_id)
LEFT JOIN loaded USING (file_id)
