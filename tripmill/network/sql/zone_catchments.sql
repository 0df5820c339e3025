WITH RECURSIVE routes AS (
    SELECT pickup_month, pickup_locationid, dropoff_locationid, count(*) AS trips
    FROM ${period_trips} WHERE pickup_locationid <> dropoff_locationid GROUP BY ALL
),
mains AS (
    SELECT pickup_month, pickup_locationid AS locationid,
           first(dropoff_locationid ORDER BY trips DESC, dropoff_locationid) AS main_destination
    FROM routes GROUP BY ALL
),
links(pickup_month, reached, onward) AS (
    FROM mains UNION SELECT pickup_month, main_destination, locationid FROM mains
),
reach(pickup_month, locationid, reached) AS (
    SELECT pickup_month, zone, zone
    FROM (SELECT pickup_month, unnest([pickup_locationid, dropoff_locationid]) AS zone FROM routes)
    UNION
    SELECT pickup_month, locationid, onward FROM reach JOIN links USING (pickup_month, reached)
)
SELECT pickup_month, locationid, main_destination, min(reached) AS catchment_id,
       count(*) AS catchment_zones
FROM reach LEFT JOIN mains USING (pickup_month, locationid)
GROUP BY ALL
