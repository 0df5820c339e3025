-- The for-hire fact table with the month and the duration that reports use.
SELECT *,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds
FROM ${fact_fhv_trips}
