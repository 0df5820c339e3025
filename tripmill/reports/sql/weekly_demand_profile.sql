WITH weekdays AS (
    SELECT isodow(day)::INTEGER AS pickup_weekday, count(*) AS days
    FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 DAY) AS calendar(day)
    GROUP BY ALL
),
trips AS (
    SELECT *,
           trip_distance > 0 AND trip_distance <= 200 AND seconds > 0 AND seconds <= 21600 AS timed
    FROM ${period_trips}
)
SELECT service_type, pickup_borough, pickup_weekday, hour(pickup_datetime)::INTEGER AS pickup_hour,
       count(*) AS trips, count(*) / max(days) AS trips_per_day,
       avg(passenger_count) AS avg_passenger_count,
       sum(trip_distance) FILTER (timed) / sum(seconds / 3600) FILTER (timed) AS miles_per_hour
FROM trips JOIN weekdays ON pickup_weekday = isodow(pickup_date)
GROUP BY ALL
