-- Monthly values that have one twelve months earlier, with the growth since.
WITH monthly AS ($monthly_metrics)
SELECT later.*, earlier.cents AS year_ago, later.cents / earlier.cents - 1 AS growth,
       later.cents * 10000000000000000000000000 // earlier.cents AS exact_order
FROM monthly later
JOIN monthly earlier
  ON earlier.metric = later.metric AND earlier.region_id = later.region_id AND earlier.m = later.m - 12
