SELECT region_id, date, home_value_yoy FROM ($mart_growth)
