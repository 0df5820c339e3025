SELECT * REPLACE (date_trunc('month', source_month)::DATE AS source_month)
FROM yellow_tripdata WHERE year(source_month) IN (2019, 2020)
