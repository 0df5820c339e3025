WITH timely AS (
    SELECT service, pulocationid, pickup_datetime, count(*) AS pickups
    FROM ${all_pickups}
    WHERE pulocationid IS NOT NULL AND date_diff('month', pickup_datetime, source_month) IN (0, 1)
    GROUP BY ALL
),
paired AS (
    SELECT taxi.*, coalesce(sum(rival.pickups), 0) AS rivals
    FROM (FROM timely WHERE service = 'green') AS taxi
    LEFT JOIN (FROM timely WHERE service = 'fhv') AS rival
      ON rival.pulocationid = taxi.pulocationid
     AND rival.pickup_datetime >= taxi.pickup_datetime - INTERVAL 30 MINUTE
     AND rival.pickup_datetime <= taxi.pickup_datetime + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT pulocationid, pickup_datetime::DATE AS pickup_date, sum(pickups)::BIGINT AS green_pickups,
       sum(if(rivals > 0, pickups, 0))::BIGINT AS contested_pickups,
       sum(pickups * rivals)::BIGINT AS matches
FROM paired GROUP BY ALL
