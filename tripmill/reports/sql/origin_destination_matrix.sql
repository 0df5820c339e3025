WITH routes AS (
    SELECT pickup_month, pickup_locationid, dropoff_locationid, count(*) AS trips,
           coalesce(sum(total_amount), 0) AS revenue
    FROM ${period_trips} GROUP BY ALL
)
SELECT there.*,
       there.trips / sum(there.trips)
           OVER (PARTITION BY there.pickup_month, there.pickup_locationid)
           AS share_of_origin,
       coalesce(back.trips, 0) AS return_trips
FROM routes AS there
LEFT JOIN routes AS back
  ON back.pickup_month = there.pickup_month
 AND back.pickup_locationid = there.dropoff_locationid
 AND back.dropoff_locationid = there.pickup_locationid
