-- The meter records that have a vendor, with their trip id and their place among its repeats.
SELECT *,
       md5(concat(vendorid, '-', pickup_datetime::VARCHAR || '+00')) AS tripid,
       row_number() OVER (
           PARTITION BY service_type, vendorid, pickup_datetime
           ORDER BY dropoff_datetime, passenger_count, trip_distance, ratecodeid,
                    store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
                    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
                    trip_type, congestion_surcharge, other_fee, source_month
       ) AS place
FROM ${meter_records}
WHERE vendorid IS NOT NULL
