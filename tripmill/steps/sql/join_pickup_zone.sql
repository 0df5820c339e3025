SELECT pickup_locationid, tripid, service_type, borough AS pickup_borough, zone AS pickup_zone
FROM ${staged_trips} JOIN ${known_zones} ON locationid = pickup_locationid
