SELECT * FROM ${declared_green_trips}
