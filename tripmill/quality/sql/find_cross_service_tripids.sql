WITH fact AS ${fact_trips}
SELECT tripid, green.vendorid, green.pickup_datetime,
       green.total_amount AS green_total, yellow.total_amount AS yellow_total,
       green.pickup_locationid = yellow.pickup_locationid
           AND green.dropoff_locationid = yellow.dropoff_locationid AS same_route
FROM fact AS green JOIN fact AS yellow USING (tripid)
WHERE green.service_type = 'Green' AND yellow.service_type = 'Yellow'
