WITH ends AS (
    SELECT *, unnest(['from', 'to']) AS direction,
           unnest([pickup_locationid, dropoff_locationid]) AS airport_locationid,
           unnest([dropoff_borough, pickup_borough]) AS other_borough
    FROM ${fact_trips}
)
SELECT service_type, airport_locationid, direction, other_borough, count(*) AS trips,
       count(*) FILTER (ratecodeid IN (2, 3)) AS airport_rate_trips,
       coalesce(sum(total_amount), 0) AS revenue, coalesce(sum(tolls_amount), 0) AS tolls
FROM ends JOIN zone_lookup ON locationid = airport_locationid AND service_zone = 'Airport'
GROUP BY ALL
