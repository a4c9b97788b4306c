WITH rules (column_name, rule) AS (
    VALUES ('region_id', 'not_null'), ('date', 'not_null'),
           ('region_name', 'max_length'), ('region_type', 'max_length'), ('state_name', 'max_length')
), broken AS (
    SELECT metric,
           unnest([
               if(region_id IS NULL, 'region_id', NULL),
               if(date IS NULL, 'date', NULL),
               if(length(region_name) > 255, 'region_name', NULL),
               if(length(region_type) > 50, 'region_type', NULL),
               if(length(state_name) > 2, 'state_name', NULL)
           ]) AS column_name
    FROM ($histories)
)
SELECT metric || '_history' AS table_name, column_name, rule, count(broken.metric) AS violations,
       if(violations > 0, 'fail', 'pass') AS status
FROM (SELECT *, unnest(['home', 'rent']) AS metric FROM rules)
LEFT JOIN broken USING (metric, column_name)
GROUP BY 1, 2, 3
