SELECT pickup_datetime, vendorid, service_type, dropoff_datetime, place AS rn
FROM ${ranked_records}
