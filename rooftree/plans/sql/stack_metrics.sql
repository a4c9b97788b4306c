SELECT metric, region_id, last_day(date) AS date, max(value) AS amount, count(*) AS source_rows
FROM (
    SELECT metric, region_id, state_name, date, value FROM ($histories)
    UNION ALL
    SELECT 'home_' || lower(trim(tier, ' ')), region_id, state_name, date, home_value FROM tier_history
)
WHERE metric IN ('home', 'rent', 'home_top', 'home_bottom')
  AND region_id IS NOT NULL AND state_name IS NOT NULL AND date IS NOT NULL AND value > 0
GROUP BY 1, 2, 3
