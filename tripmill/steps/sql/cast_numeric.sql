SELECT TRY_CAST(COLUMNS('distance|amount|extra|tax|surcharge')::VARCHAR AS DECIMAL(38, 9)),
       pickup_datetime, vendorid, service_type
FROM ${meter_records}
