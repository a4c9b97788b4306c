-- Every field of every delivered file. The header is record 0.
WITH files AS (
    SELECT file_id,
           [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line <> '']
               AS lines
    FROM landed_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files
), records AS (
    SELECT file_id, record_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields FROM lines
), fields AS (
    SELECT file_id, record_no, len(fields) AS width, generate_subscripts(fields, 1) AS column_no,
           unnest(fields) AS field
    FROM records
)
SELECT file_id, record_no::INT AS record_no, column_no::INT AS column_no, width,
       nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS text
FROM fields
