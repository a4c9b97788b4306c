-- Monthly home values with the highest of the region's earlier ones.
SELECT *, max(value) OVER (PARTITION BY region_id ORDER BY m ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS peak
FROM ($monthly_homes)
