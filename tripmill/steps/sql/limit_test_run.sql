SELECT * FROM ${staged_trips}
QUALIFY row_number() OVER (PARTITION BY service_type ORDER BY tripid) <= 100
