SELECT *,
       if(home_value_last_year > 0, (home_value - home_value_last_year) / home_value_last_year, NULL)
           AS home_value_yoy
FROM ($lag_12)
