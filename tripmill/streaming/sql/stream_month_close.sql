WITH entries AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           date_diff('month', tpep_pickup_datetime, source_month) > 1 AS late,
           TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9)) AS total
    FROM yellow_tripdata
    WHERE vendorid IS NOT NULL AND year(tpep_pickup_datetime) IN (2019, 2020)
)
SELECT pickup_month,
       count(*) FILTER (NOT late) AS booked_rows,
       coalesce(sum(total) FILTER (NOT late), 0) AS booked_total,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(total) FILTER (late), 0) AS late_total,
       (SELECT max(source_month) FROM yellow_tripdata) > last_day(pickup_month) AS is_closed
FROM entries GROUP BY pickup_month
