-- The staged rows of both metrics after each winning update has replaced the rows of its key.
WITH winners AS ($winning_updates)
SELECT metric, region_id, state, date, value FROM ($staged) ANTI JOIN winners USING (metric, region_id, date)
UNION ALL
SELECT metric, region_id, state_name, date, amount FROM winners WHERE state_name IS NOT NULL AND amount IS NOT NULL
