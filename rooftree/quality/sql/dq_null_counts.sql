SELECT * FROM ($dq_report) WHERE check_name = 'null_count'
