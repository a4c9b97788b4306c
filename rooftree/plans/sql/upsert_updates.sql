WITH winners AS ($winning_updates)
SELECT metric, region_id, date, amount, update_id FROM winners WHERE amount IS NOT NULL
UNION ALL
SELECT metric, region_id, date, max(value), NULL
FROM ($histories)
ANTI JOIN winners USING (metric, region_id, date)
WHERE region_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2, 3
