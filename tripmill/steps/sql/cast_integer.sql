SELECT tpep_pickup_datetime, passenger_count, ratecodeid, payment_type
FROM ${conform_yellow_types} WHERE issue_no IS NOT NULL
