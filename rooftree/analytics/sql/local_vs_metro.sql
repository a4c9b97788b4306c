WITH growths AS ($calendar_growth)
SELECT member.region_id, member.date, metro_id, member.home_value, metro.home_value AS metro_value,
       member.home_value / metro.home_value AS value_ratio, member.home_value_yoy AS local_growth,
       metro.home_value_yoy AS metro_growth, local_growth - metro_growth AS excess_growth
FROM growths member
JOIN region_directory USING (region_id)
JOIN growths metro ON metro.region_id = metro_id AND metro.date = member.date
WHERE region_type IN ('zip', 'city')
