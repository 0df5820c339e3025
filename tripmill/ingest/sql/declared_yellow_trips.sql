SELECT * EXCLUDE (source_month) FROM yellow_tripdata
