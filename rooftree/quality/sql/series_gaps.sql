WITH monthly AS ($monthly_metrics)
SELECT a.metric, a.region_id, last_day(a.date + 1) AS gap_start, b.date - day(b.date)::INT AS gap_end,
       (b.m - a.m - 1)::INT AS missing_months, a.value AS value_before, b.value AS value_after
FROM monthly a
ASOF JOIN monthly b ON a.metric = b.metric AND a.region_id = b.region_id AND a.m < b.m
WHERE b.m - a.m > 1
