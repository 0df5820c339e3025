SELECT pickup_locationid, pickup_month,
       count(*) FILTER (service_type = 'Yellow') AS yellow_trips,
       count(*) FILTER (service_type = 'Green') AS green_trips,
       count(*) FILTER (service_type IS NULL) AS fhv_trips,
       yellow_trips / count(*) AS yellow_share,
       green_trips / count(*) AS green_share,
       fhv_trips / count(*) AS fhv_share,
       CASE WHEN fhv_trips >= greatest(green_trips, yellow_trips) THEN 'fhv'
            WHEN green_trips >= yellow_trips THEN 'green'
            ELSE 'yellow' END AS top_service
FROM (FROM ${dated_trips} UNION ALL BY NAME FROM ${dated_fhv_trips})
WHERE year(pickup_month) IN (2019, 2020)
GROUP BY 1, 2
