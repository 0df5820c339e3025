WITH months AS (
    SELECT base, pickup_month, count(*) AS trips, count(*) FILTER (sr_flag = 1) AS shared_trips,
           count(DISTINCT pickup_datetime::DATE) AS active_days,
           count(DISTINCT pickup_locationid) AS pickup_zones,
           row_number() OVER (PARTITION BY base ORDER BY pickup_month) AS nth
    FROM ${dated_fhv_trips} WHERE year(pickup_month) IN (2019, 2020)
    GROUP BY base, pickup_month
),
streaks AS (
    SELECT *, row_number() OVER (PARTITION BY base, pickup_month - to_months(nth::INTEGER)
                                 ORDER BY pickup_month)::INTEGER AS streak_months
    FROM months
)
SELECT * EXCLUDE (nth, streak_months),
       CASE WHEN nth = 1 THEN 'new' WHEN streak_months > 1 THEN 'continuing' ELSE 'returning' END
           AS status,
       streak_months
FROM streaks
