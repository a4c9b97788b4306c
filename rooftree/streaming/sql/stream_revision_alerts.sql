SELECT update_id, metric, region_id, date, stored_value, amount,
       (amount - stored_value) / stored_value AS relative_change
FROM ($valid_updates)
JOIN (SELECT metric, region_id, date, max(value) AS stored_value FROM ($histories) WHERE value > 0 GROUP BY ALL)
    USING (metric, region_id, date)
WHERE abs(amount - stored_value) * 20 > stored_value
