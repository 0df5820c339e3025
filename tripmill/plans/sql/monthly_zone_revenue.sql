-- The mean distance is worked out in whole billionths, as DuckDB averages decimals as doubles.
WITH grouped AS (
    SELECT pickup_zone AS revenue_zone,
           date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           service_type,
           sum(fare_amount) AS revenue_monthly_fare,
           sum(COLUMNS('^(extra|mta_tax|t.*_amount|.*_surcharge)$')) AS "revenue_monthly_\1",
           count(*) AS total_monthly_trips,
           avg(passenger_count) AS avg_montly_passenger_count,
           (sum(trip_distance) * 1000000000)::HUGEINT AS billionths,
           nullif(count(trip_distance), 0) AS measured
    FROM ${fact_trips}
    GROUP BY ALL
)
SELECT * EXCLUDE (billionths, measured),
       (sign(billionths) * ((2 * abs(billionths) + measured) // (2 * measured)))::DECIMAL(28, 0)
           * 0.000000001 AS avg_montly_trip_distance
FROM grouped
