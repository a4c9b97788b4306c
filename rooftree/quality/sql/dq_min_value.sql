SELECT * FROM ($dq_report) WHERE check_name = 'min_value'
