SELECT * FROM fhv_tripdata
