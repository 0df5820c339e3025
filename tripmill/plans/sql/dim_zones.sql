SELECT * REPLACE (locationid::DECIMAL(38, 9) AS locationid,
                  service_zone.replace('Boro', 'Green') AS service_zone)
FROM zone_lookup
