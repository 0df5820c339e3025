SELECT * FROM ${declared_fhv_trips}
