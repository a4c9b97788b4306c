SELECT DISTINCT * FROM rent_history
