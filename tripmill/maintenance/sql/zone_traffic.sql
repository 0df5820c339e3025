-- How many staged trips start or end at each zone id.
SELECT locationid, count(*) AS trips
FROM (SELECT unnest(list_distinct([pickup_locationid, dropoff_locationid])) AS locationid
      FROM ${staged_trips})
GROUP BY ALL
