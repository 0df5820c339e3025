SELECT * EXCLUDE (ehail_fee, source_month), date_trunc('month', source_month)::DATE AS file_month
FROM green_tripdata
