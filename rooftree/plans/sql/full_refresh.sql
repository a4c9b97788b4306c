WITH home_history AS MATERIALIZED ($raw_home_values), rent_history AS MATERIALIZED ($raw_rents)
SELECT * FROM ($dq_report)
