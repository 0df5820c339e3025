-- The fact table with the calendar fields and the duration that reports use.
SELECT *,
       pickup_datetime::DATE AS pickup_date,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds
FROM ${fact_trips}
