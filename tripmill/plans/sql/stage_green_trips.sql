SELECT * EXCLUDE (service_type) FROM ${staged_trips} WHERE service_type = 'Green'
