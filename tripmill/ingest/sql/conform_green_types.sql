SELECT * EXCLUDE (ehail_fee), NULL::INTEGER AS issue_no FROM green_tripdata
UNION ALL BY NAME
SELECT * REPLACE (make_timestamp(epoch_us(lpep_pickup_datetime)) AS lpep_pickup_datetime,
                  make_timestamp(epoch_us(lpep_dropoff_datetime)) AS lpep_dropoff_datetime,
                  TRY_CAST(round(payment_type) AS BIGINT) AS payment_type,
                  TRY_CAST(round(trip_type) AS BIGINT) AS trip_type)
FROM green_reissued
