SELECT pickup_datetime, vendorid, service_type, column_name
FROM ${meter_records} UNPIVOT INCLUDE NULLS (zone FOR column_name IN (pulocationid, dolocationid))
WHERE zone IS NULL
