SELECT md5(concat(vendorid, '-', pickup_datetime::VARCHAR || '+00')) AS tripid,
       pickup_datetime, vendorid, service_type
FROM ${meter_records}
