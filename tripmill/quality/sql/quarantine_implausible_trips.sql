SELECT service_type, tripid,
       concat_ws(',',
           if(fare_amount BETWEEN 0 AND 1000 AND total_amount BETWEEN 0 AND 1000,
              NULL, 'bad_amount'),
           if(trip_distance > 0 AND trip_distance <= 200, NULL, 'bad_distance'),
           if(seconds <= 0 OR seconds > 21600, 'bad_duration', NULL),
           if(seconds IS NULL, 'missing_time', NULL),
           if(year(pickup_datetime) NOT IN (2019, 2020), 'out_of_period', NULL)) AS reasons
FROM ${dated_trips}
WHERE reasons <> ''
