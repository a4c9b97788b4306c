-- Both raw tables, one below the other.
SELECT 'home' AS metric, * RENAME (home_value AS value) FROM home_history
UNION ALL
SELECT 'rent', * FROM rent_history
