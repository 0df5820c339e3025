SELECT id::BIGINT AS locationid, borough, zone, service_zone
FROM ${zone_file_records}
WHERE regexp_full_match(id, '[+-]?\d+')
