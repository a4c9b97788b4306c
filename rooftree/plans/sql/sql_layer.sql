SELECT state, year(date)::INT AS calendar_year, count(*) AS row_count,
       count(price_to_rent_ratio) AS ratio_count, avg(price_to_rent_ratio) AS mean_ratio
FROM ($mart_time_series)
GROUP BY ALL
