SELECT service_type, vendorid,
       lag(pickup_datetime) OVER (PARTITION BY service_type, vendorid ORDER BY pickup_datetime)
           AS gap_start,
       pickup_datetime AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM ${meter_records}
WHERE vendorid IS NOT NULL AND year(pickup_datetime) IN (2019, 2020)
QUALIFY gap_seconds >= 21600
