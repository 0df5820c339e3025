WITH rides AS (FROM ${dated_fhv_trips} WHERE sr_flag = 1 AND seconds > 0),
paired AS (
    SELECT ride.*, count(*) - 1 AS partners
    FROM rides AS ride JOIN rides AS other USING (base, pickup_locationid)
    WHERE other.pickup_datetime < ride.dropoff_datetime
      AND ride.pickup_datetime < other.dropoff_datetime
    GROUP BY ALL
)
SELECT base, pickup_month, count(*) AS shared_trips,
       count(*) FILTER (partners > 0) AS matched_trips,
       sum(partners)::BIGINT AS partners_total, max(partners) AS partners_max
FROM paired GROUP BY ALL
