WITH winners AS (
    SELECT region_id, last_day(date) AS month_end, year(date) * 12 + month(date) AS m, amount
    FROM ($valid_updates)
    WHERE metric = 'home'
    QUALIFY row_number() OVER (PARTITION BY region_id, m ORDER BY published_at DESC, update_id DESC) = 1
), stored AS (
    SELECT region_id, year(date) * 12 + month(date) AS m, max(home_value) AS amount FROM home_history GROUP BY ALL
)
SELECT later.region_id, later.month_end AS date, later.amount AS home_value,
       if(earlier.m IS NULL, stored.amount, earlier.amount) AS home_value_last_year,
       if(home_value_last_year > 0, (later.amount - home_value_last_year) / home_value_last_year, NULL)
           AS home_value_yoy
FROM winners later
LEFT JOIN winners earlier ON earlier.region_id = later.region_id AND earlier.m = later.m - 12
LEFT JOIN stored ON stored.region_id = later.region_id AND stored.m = later.m - 12
WHERE later.amount IS NOT NULL
