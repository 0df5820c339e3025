SELECT model, arg_max(status, list_position(['pass', 'warn', 'error'], status)) AS status
FROM ${staging_check_suite}
GROUP BY model
