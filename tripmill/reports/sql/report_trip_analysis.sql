SELECT service_type, pickup_borough, pickup_month, count(*) AS trips,
       avg(passenger_count) AS avg_passenger_count, avg(trip_distance) AS avg_trip_distance
FROM ${dated_trips} GROUP BY ALL
