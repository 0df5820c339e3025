SELECT * EXCLUDE (source_month) FROM fhv_tripdata
