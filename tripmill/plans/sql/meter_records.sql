-- Every raw row of both taxi services under common names.
SELECT 'Yellow' AS service_type, 1::BIGINT AS trip_type,
       * RENAME (tpep_pickup_datetime AS pickup_datetime,
                 tpep_dropoff_datetime AS dropoff_datetime,
                 airport_fee AS other_fee)
FROM yellow_tripdata
UNION ALL BY NAME
SELECT 'Green' AS service_type,
       * RENAME (lpep_pickup_datetime AS pickup_datetime,
                 lpep_dropoff_datetime AS dropoff_datetime,
                 ehail_fee AS other_fee)
FROM green_tripdata
