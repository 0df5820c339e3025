SELECT * FROM ${worst_check_status}
