-- The staged trips of both services. A double is converted by its shortest decimal form.
WITH exact AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, 'distance|amount|extra|tax|surcharge')),
           TRY_CAST(COLUMNS('distance|amount|extra|tax|surcharge')::VARCHAR AS DECIMAL(38, 9))
    FROM ${ranked_records}
    WHERE place = 1
)
SELECT tripid, vendorid, ratecodeid, pulocationid AS pickup_locationid,
       dolocationid AS dropoff_locationid, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
       passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, payment_type,
       MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute', 5: 'Unknown',
            6: 'Voided trip'}[payment_type] AS payment_type_description,
       congestion_surcharge, service_type
FROM exact
