WITH taxi_files AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, * FROM ${conform_yellow_types}
    UNION ALL BY NAME
    SELECT 'green' AS service, lpep_pickup_datetime AS pickup, * FROM ${conform_green_types}
),
trips AS (
    SELECT service, pickup, passenger_count, total_amount
    FROM taxi_files
    QUALIFY rank() OVER (
        PARTITION BY service, date_trunc('month', source_month) ORDER BY issue_no DESC NULLS LAST
    ) = 1
    UNION ALL
    SELECT 'fhv', pickup_datetime, NULL, NULL FROM fhv_tripdata
)
SELECT service, pickup::DATE AS pickup_date, count(*) AS row_count,
       sum(passenger_count)::BIGINT AS passengers,
       sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9))) AS total_amount
FROM trips
GROUP BY ALL
