SELECT * FROM home_history
