WITH moves AS (
    SELECT unnest([pickup_locationid, dropoff_locationid]) AS locationid,
           date_trunc('hour', unnest([pickup_datetime, dropoff_datetime])) AS hour_start,
           unnest([-1, 1]) AS change
    FROM ${fact_trips}
)
SELECT locationid, hour_start,
       count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       sum(sum(change)) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT
           AS day_balance
FROM moves WHERE year(hour_start) IN (2019, 2020)
GROUP BY locationid, hour_start
