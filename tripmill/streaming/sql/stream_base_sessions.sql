WITH pickups AS (
    SELECT upper(trim(dispatching_base_num, ' ')) AS base, pickup_datetime,
           pickup_datetime > INTERVAL 30 MINUTE
               + lag(pickup_datetime) OVER (PARTITION BY base ORDER BY pickup_datetime) AS resumes
    FROM fhv_tripdata
    WHERE base <> '' AND date_diff('month', pickup_datetime, source_month) IN (0, 1)
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY base ORDER BY pickup_datetime) AS breaks
    FROM pickups
)
SELECT base, min(pickup_datetime) AS session_start, max(pickup_datetime) AS session_end,
       count(*) AS pickups
FROM numbered GROUP BY base, breaks
