SELECT service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       abs(total) AS amount,
       count(*) FILTER (total < 0) AS reversals,
       count(*) FILTER (total > 0) AS charges,
       greatest(reversals - charges, 0) AS unmatched_reversals
FROM (SELECT *, TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9)) AS total FROM ${meter_records})
GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING reversals > 0
