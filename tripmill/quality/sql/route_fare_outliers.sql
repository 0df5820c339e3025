WITH fares AS (FROM ${fact_trips} WHERE fare_amount > 0),
routes AS (
    SELECT pickup_locationid, dropoff_locationid,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM fares GROUP BY ALL HAVING count(*) >= 8
)
SELECT service_type, tripid, pickup_locationid, dropoff_locationid, fare_amount,
       lower_quartile, upper_quartile
FROM fares JOIN routes USING (pickup_locationid, dropoff_locationid)
WHERE fare_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
