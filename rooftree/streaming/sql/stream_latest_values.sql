SELECT metric, region_id, date, amount, update_id, published_at AT TIME ZONE 'UTC' AS published_at,
       amount IS NULL AS withdrawn
FROM ($winning_updates)
