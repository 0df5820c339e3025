SELECT service_type, pickup_datetime::DATE AS pickup_date, count(*) AS row_count
FROM ${meter_records} GROUP BY ALL
