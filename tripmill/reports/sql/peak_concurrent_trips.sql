-- A peak begins at a pickup or at midnight, so the trips under way are counted at each of those.
WITH spells AS (
    SELECT service_type, pickup_datetime, dropoff_datetime,
           unnest(list_distinct([pickup_date, dropoff_datetime::DATE])) AS trip_date
    FROM ${period_trips} WHERE seconds > 0 AND seconds <= 21600
),
instants AS (
    SELECT DISTINCT service_type, trip_date, greatest(pickup_datetime, trip_date) AS peak_at
    FROM spells
)
SELECT service_type, trip_date, count(*) AS peak_trips, peak_at
FROM instants JOIN spells USING (service_type, trip_date)
WHERE pickup_datetime <= peak_at AND peak_at < dropoff_datetime
GROUP BY service_type, trip_date, peak_at
QUALIFY 1 = rank() OVER (PARTITION BY service_type, trip_date ORDER BY peak_trips DESC, peak_at)
