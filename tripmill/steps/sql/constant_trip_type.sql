SELECT pickup_datetime, vendorid, service_type, trip_type FROM ${meter_records}
