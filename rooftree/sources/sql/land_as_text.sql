SELECT COLUMNS(*)::VARCHAR FROM home_history
