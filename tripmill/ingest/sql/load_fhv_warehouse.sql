SELECT *, pickup_datetime::DATE AS pickup_date FROM ${declared_fhv_trips}
