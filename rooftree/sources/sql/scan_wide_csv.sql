WITH fields AS ($delivered_fields),
records AS (SELECT DISTINCT file_id, record_no, width FROM fields WHERE record_no > 0)
SELECT records.file_id, records.record_no, head.column_no, head.text AS header, body.text AS cell
FROM records
JOIN fields head ON head.file_id = records.file_id AND head.record_no = 0 AND head.width >= records.width
LEFT JOIN fields body
  ON body.file_id = records.file_id AND body.record_no = records.record_no AND body.column_no = head.column_no
