WITH routes AS (
    SELECT year(pickup_month)::INTEGER AS pickup_year, pickup_locationid, dropoff_locationid,
           count(*) AS trips,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
           list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM ${dated_fhv_trips}
    WHERE pickup_year IN (2019, 2020) AND seconds > 0 AND seconds <= 21600
    GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY pickup_year, pickup_locationid ORDER BY p90_seconds DESC)::INTEGER
              AS slow_rank
FROM routes
