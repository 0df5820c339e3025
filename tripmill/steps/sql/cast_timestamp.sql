SELECT vendorid, lpep_pickup_datetime, lpep_dropoff_datetime
FROM ${conform_green_types} WHERE issue_no IS NOT NULL
