WITH staged AS ${staged_trips},
models(model, service) AS (
    VALUES ('stg_green_tripdata', 'Green'), ('stg_yellow_tripdata', 'Yellow')
),
failures(service, column_name, check_name) AS (
    SELECT service_type, 'tripid', 'unique' FROM staged
    WHERE tripid IS NOT NULL GROUP BY service_type, tripid HAVING count(*) > 1
    UNION ALL SELECT service_type, 'tripid', 'not_null' FROM staged WHERE tripid IS NULL
    UNION ALL SELECT service_type, column_name, 'relationships' FROM ${check_zone_relationships}
    UNION ALL SELECT service_type, column_name, 'accepted_values' FROM ${check_accepted_codes}
),
checks AS (
    SELECT model, service,
           unnest(['tripid', 'tripid', 'pickup_locationid', 'dropoff_locationid', 'payment_type'])
               AS column_name,
           unnest(['unique', 'not_null', 'relationships', 'relationships', 'accepted_values'])
               AS check_name
    FROM models
)
SELECT model, column_name, check_name,
       if(service = 'Green' AND column_name = 'dropoff_locationid', 'error', 'warn') AS severity,
       count(failures.service) AS failures,
       if(count(failures.service) = 0, 'pass', severity) AS status
FROM checks LEFT JOIN failures USING (service, column_name, check_name)
GROUP BY model, service, column_name, check_name
