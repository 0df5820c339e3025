WITH staged AS ${staged_trips},
strays(service_type, column_name, bad_value) AS (
    SELECT service_type, 'payment_type', payment_type::VARCHAR
    FROM staged WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT service_type, 'ratecodeid', ratecodeid::VARCHAR
    FROM staged WHERE ratecodeid NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT service_type, 'store_and_fwd_flag', store_and_fwd_flag
    FROM staged WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
SELECT *, count(*) AS n_records FROM strays GROUP BY ALL
