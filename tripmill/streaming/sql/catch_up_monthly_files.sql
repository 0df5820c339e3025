SELECT service, source_month, count(*) AS row_count,
       count(*) - count(pickup_datetime) AS null_pickups,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ${all_pickups} GROUP BY ALL
