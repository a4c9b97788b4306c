WITH homes AS ($monthly_homes)
SELECT a.region_id, a.date, a.value AS home_value, year_ago.value AS home_value_last_year,
       a.cents / year_ago.cents - 1 AS home_value_yoy, a.cents / month_ago.cents - 1 AS home_value_mom,
       (a.m - lag(a.m, 12) OVER (PARTITION BY a.region_id ORDER BY a.m))::INT AS twelfth_back_months
FROM homes a
LEFT JOIN homes year_ago ON year_ago.region_id = a.region_id AND year_ago.m = a.m - 12
LEFT JOIN homes month_ago ON month_ago.region_id = a.region_id AND month_ago.m = a.m - 1
