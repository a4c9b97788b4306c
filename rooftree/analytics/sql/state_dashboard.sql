WITH levels AS (
    SELECT state, date, count(DISTINCT region_id) AS region_count, median(home_value::DOUBLE) AS median_home_value,
           median(rent_value::DOUBLE) AS median_rent, median(price_to_rent_ratio) AS median_ratio
    FROM ($mart_time_series)
    GROUP BY ALL
), growths AS (
    SELECT state, date, median(home_value_yoy) AS median_yoy, avg((home_value_yoy < 0)::INT) AS falling_share
    FROM ($mart_growth)
    GROUP BY ALL
)
SELECT * FROM levels JOIN growths USING (state, date)
