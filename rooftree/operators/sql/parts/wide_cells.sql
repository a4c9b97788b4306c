-- Every month cell of both panels, empty ones too.
SELECT * EXCLUDE (header), strptime(header, 'm_%Y_%m_%d')::DATE AS date, $cell_amount AS amount
FROM (
    SELECT 'home' AS metric, * FROM home_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^m_')))
    UNION ALL BY NAME
    SELECT 'rent' AS metric, * FROM rent_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^m_')))
)
