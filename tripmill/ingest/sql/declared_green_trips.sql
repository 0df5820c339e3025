SELECT * EXCLUDE (source_month, ehail_fee) FROM green_tripdata
