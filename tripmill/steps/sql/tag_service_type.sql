SELECT tripid, service_type FROM ${staged_trips}
