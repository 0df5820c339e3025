SELECT * FROM ${load_yellow_warehouse}
WHERE tpep_pickup_datetime >= '2019-02-27 18:00:00' AND tpep_pickup_datetime < '2019-04-02 06:00:00'
