SELECT * FROM ${declared_yellow_trips}
