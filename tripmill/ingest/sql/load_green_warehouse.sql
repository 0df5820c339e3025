SELECT *, lpep_pickup_datetime::DATE AS pickup_date FROM ${declared_green_trips}
