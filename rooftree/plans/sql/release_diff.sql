WITH stored AS (
    SELECT region_id, date, max(home_value) AS old_value FROM home_history GROUP BY ALL
), released AS (
    SELECT region_id, date, max(home_value) AS new_value FROM ($raw_home_values) GROUP BY ALL
)
SELECT region_id, date,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END
           AS change_type,
       old_value, new_value, if(old_value > 0, (new_value - old_value) / old_value, NULL) AS relative_change
FROM stored
FULL JOIN released USING (region_id, date)
WHERE region_id IS NOT NULL AND date IS NOT NULL AND old_value IS DISTINCT FROM new_value
