SELECT metric, region_id, min(date) AS first_month, max(date) AS last_month,
       arg_max(value, m) / arg_min(value, m) - 1 AS total_growth,
       if(max(m) - min(m) >= 12, pow(arg_max(value, m) / arg_min(value, m), 12 / (max(m) - min(m))) - 1, NULL)
           AS annual_growth,
       stddev_samp(ln(quotient)) * sqrt(12) AS volatility
FROM ($monthly_changes)
GROUP BY metric, region_id
