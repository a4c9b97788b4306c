-- Monthly home values and rents, one below the other.
SELECT 'home' AS metric, * FROM ($monthly_homes)
UNION ALL
SELECT 'rent', * FROM ($monthly_rents)
