WITH known AS ${known_zones}
SELECT DISTINCT
       upper(trim(dispatching_base_num, ' ')) AS base, pickup_datetime, dropoff_datetime,
       pulocationid AS pickup_locationid, origin.borough AS pickup_borough,
       origin.zone AS pickup_zone, dolocationid AS dropoff_locationid,
       target.borough AS dropoff_borough, target.zone AS dropoff_zone, sr_flag
FROM fhv_tripdata
JOIN known AS origin ON origin.locationid = pulocationid
JOIN known AS target ON target.locationid = dolocationid
WHERE base <> ''
