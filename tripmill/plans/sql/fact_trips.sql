WITH known AS ${known_zones}
SELECT tripid, vendorid, service_type, ratecodeid,
       pickup_locationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       dropoff_locationid, target.borough AS dropoff_borough, target.zone AS dropoff_zone,
       trip.* EXCLUDE (tripid, vendorid, service_type, ratecodeid, pickup_locationid,
                       dropoff_locationid)
FROM ${staged_trips} AS trip
JOIN known AS origin ON origin.locationid = pickup_locationid
JOIN known AS target ON target.locationid = dropoff_locationid
