SELECT * FROM ($dq_report) WHERE check_name = 'non_empty'
