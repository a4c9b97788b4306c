-- Monthly values with their quotient over the previous calendar month's, where there is one.
WITH monthly AS ($monthly_metrics)
SELECT a.*, a.cents / b.cents AS quotient
FROM monthly a
LEFT JOIN monthly b ON a.metric = b.metric AND a.region_id = b.region_id AND b.m = a.m - 1
