SELECT * REPLACE (coalesce(trips, 0) AS trips)
FROM ${known_zones} LEFT JOIN ${zone_traffic} USING (locationid)
