-- The file, pickup time and route of every raw row of the three services.
SELECT lower(service_type) AS service, source_month, pickup_datetime, pulocationid, dolocationid
FROM ${meter_records}
UNION ALL
SELECT 'fhv', source_month, pickup_datetime, pulocationid, dolocationid FROM fhv_tripdata
