SELECT * FROM ($dq_report) WHERE check_name = 'row_count'
