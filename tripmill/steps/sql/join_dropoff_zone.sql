SELECT dropoff_locationid, tripid, service_type, borough AS dropoff_borough, zone AS dropoff_zone
FROM ${staged_trips} JOIN ${known_zones} ON locationid = dropoff_locationid
