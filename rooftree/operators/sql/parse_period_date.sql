SELECT header, date, count(*) AS column_count FROM ($classify_headers) WHERE role <> 'id' GROUP BY ALL
