SELECT * FROM ($dq_report) WHERE check_name = 'date_range'
