SELECT *, if(rent_value > 0, home_value / (rent_value * 12), NULL) AS price_to_rent_ratio FROM ($align_metrics)
