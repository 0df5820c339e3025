WITH pickups AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime) - to_minutes(unnest([0, 30]))
                  AS window_start
    FROM yellow_tripdata
    WHERE date_diff('month', tpep_pickup_datetime, source_month) IN (0, 1)
)
SELECT pulocationid, window_start, borough, count(*) AS pickups,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM pickups JOIN ${known_zones} ON locationid = pulocationid
GROUP BY ALL
