SELECT pickup_datetime, vendorid, service_type, column_name, bad_value
FROM ${meter_records} UNPIVOT (bad_value FOR column_name IN (pulocationid, dolocationid))
ANTI JOIN zone_lookup ON locationid = bad_value
