SELECT zones.locationid, service_zone, coalesce(trips, 0) AS trips
FROM ${dim_zones} AS zones LEFT JOIN ${zone_traffic} USING (locationid)
