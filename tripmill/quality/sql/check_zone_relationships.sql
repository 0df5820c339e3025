SELECT service_type, tripid, column_name, locationid
FROM ${staged_trips} UNPIVOT (locationid FOR column_name IN (pickup_locationid, dropoff_locationid))
ANTI JOIN zone_lookup USING (locationid)
