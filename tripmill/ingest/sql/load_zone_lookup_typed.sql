SELECT id::DECIMAL(38, 9) AS locationid, borough, zone, service_zone
FROM ${zone_file_records}
WHERE regexp_full_match(id, '[+-]?(\d+\.?\d*|\.\d+)')
