SELECT *, tpep_pickup_datetime::DATE AS pickup_date FROM ${declared_yellow_trips}
