SELECT service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       source_month, total_amount, payment_type, count(*) OVER trip AS copies
FROM (SELECT * REPLACE (nullif(total_amount, 'NaN') AS total_amount) FROM ${meter_records})
WHERE vendorid IS NOT NULL
WINDOW trip AS (PARTITION BY service_type, vendorid, pickup_datetime, dropoff_datetime,
                             pulocationid, dolocationid)
QUALIFY row_number() OVER (trip ORDER BY source_month DESC, total_amount DESC, payment_type) = 1
