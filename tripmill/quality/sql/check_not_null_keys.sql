SELECT service_type, column_name, source_month, vendorid, pickup_datetime, dropoff_datetime,
       pulocationid, dolocationid
FROM (SELECT *, 'vendorid' AS column_name FROM ${meter_records} WHERE vendorid IS NULL
      UNION ALL
      SELECT *, 'pickup_datetime' FROM ${meter_records} WHERE pickup_datetime IS NULL)
