WITH steps AS (
    SELECT *, unnest(range(1, missing_months + 1)) AS step
    FROM ($series_gaps)
    WHERE metric = 'home' AND missing_months <= 12
)
SELECT region_id, date, value::DOUBLE AS home_value, false AS is_filled FROM ($monthly_homes)
UNION ALL
SELECT region_id, last_day(gap_start + to_months(step::INT - 1)),
       value_before + (value_after - value_before)::DOUBLE * step / (missing_months + 1), true
FROM steps
