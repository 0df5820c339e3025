WITH RECURSIVE cells AS (
    SELECT origin.locationid AS origin_id, target.locationid AS target_id, count(*) AS trips
    FROM fhv_tripdata
    LEFT JOIN ${known_zones} AS origin ON origin.locationid = pulocationid
    LEFT JOIN ${known_zones} AS target ON target.locationid = dolocationid
    GROUP BY ALL
),
estimates AS (
    SELECT route.*, coalesce(leaving.trips, 0) AS leaving, coalesce(arriving.trips, 0) AS arriving,
           route.trips::DOUBLE AS estimate, 0 AS step
    FROM cells AS route
    LEFT JOIN cells AS leaving ON leaving.origin_id = route.origin_id AND leaving.target_id IS NULL
    LEFT JOIN cells AS arriving
      ON arriving.target_id = route.target_id AND arriving.origin_id IS NULL
    WHERE route.origin_id IS NOT NULL AND route.target_id IS NOT NULL
    UNION ALL
    SELECT origin_id, target_id, trips, leaving, arriving,
           trips + leaving * estimate / sum(estimate) OVER (PARTITION BY origin_id)
                 + arriving * estimate / sum(estimate) OVER (PARTITION BY target_id),
           step + 1
    FROM estimates WHERE step < 10
)
SELECT origin_id AS pulocationid, target_id AS dolocationid, trips AS observed_trips,
       estimate AS estimated_trips
FROM estimates WHERE step = 10
