SELECT service_type, vendorid, pickup_datetime, count(*) AS n_records
FROM ${meter_records}
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL HAVING n_records > 1
