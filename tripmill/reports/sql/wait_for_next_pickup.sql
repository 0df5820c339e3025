-- Every dropoff is paired with the pickups of its own and the following hour.
WITH trips AS (FROM ${dated_trips} WHERE seconds > 0),
pickups AS (
    SELECT service_type, pickup_locationid AS dropoff_locationid, tripid AS next_tripid,
           pickup_datetime AS picked_up,
           date_trunc('hour', pickup_datetime) - to_hours(unnest([0, 1])) AS hour
    FROM trips
),
nearest AS (
    SELECT service_type, tripid, next_tripid,
           (epoch_us(picked_up) - epoch_us(dropoff_datetime)) / 1e6 AS wait_seconds
    FROM (SELECT *, date_trunc('hour', dropoff_datetime) AS hour FROM trips)
    JOIN pickups USING (service_type, dropoff_locationid, hour)
    WHERE wait_seconds BETWEEN 0 AND 3600
    QUALIFY 1 = rank() OVER (PARTITION BY service_type, tripid ORDER BY picked_up, next_tripid)
)
SELECT service_type, tripid, dropoff_locationid, next_tripid, wait_seconds
FROM trips LEFT JOIN nearest USING (service_type, tripid)
