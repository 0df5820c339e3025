WITH flagged AS (
    SELECT service_type, source_month, vendorid IS NULL AS no_vendor,
           pulocationid IS NOT NULL AND origin.locationid IS NULL AS no_origin,
           dolocationid IS NOT NULL AND target.locationid IS NULL AS no_target,
           payment_type NOT BETWEEN 1 AND 6 AS odd_payment
    FROM ${meter_records}
    LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup AS target ON target.locationid = dolocationid
)
SELECT service_type, source_month, count(*) AS row_count,
       count(*) FILTER (no_vendor) AS null_vendor,
       count(*) FILTER (no_origin) AS orphan_pickup,
       count(*) FILTER (no_target) AS orphan_dropoff,
       count(*) FILTER (odd_payment) AS bad_payment,
       count(*) FILTER (no_vendor OR no_origin OR no_target OR odd_payment) AS bad_rows,
       CASE WHEN service_type = 'Green' AND orphan_dropoff > 0 THEN 'error'
            WHEN bad_rows > 0 THEN 'warn' ELSE 'pass' END AS status
FROM flagged GROUP BY service_type, source_month
