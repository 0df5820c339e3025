WITH codes AS (
    SELECT service_type, source_month, COLUMNS('payment_type|ratecodeid|flag')::VARCHAR
    FROM ${meter_records}
)
SELECT *, count(*) AS n_records
FROM codes UNPIVOT (bad_value FOR column_name IN (payment_type, ratecodeid, store_and_fwd_flag))
WHERE NOT regexp_full_match(bad_value, if(column_name = 'store_and_fwd_flag', '[YN]', '[1-6]'))
GROUP BY ALL
