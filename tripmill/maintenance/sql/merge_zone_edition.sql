WITH edition AS (
    SELECT id::BIGINT AS locationid, arg_max([borough, zone, service_zone], line_no) AS fresh
    FROM ${zone_file_records}
    WHERE regexp_full_match(id, '[+-]?\d+')
    GROUP BY ALL
),
lookup AS (SELECT locationid, [borough, zone, service_zone] AS stale FROM zone_lookup)
SELECT locationid,
       coalesce(fresh, stale)[1] AS borough,
       coalesce(fresh, stale)[2] AS zone,
       coalesce(fresh, stale)[3] AS service_zone,
       CASE WHEN stale IS NULL THEN 'insert'
            WHEN fresh IS NULL THEN 'absent'
            WHEN fresh IS DISTINCT FROM stale THEN 'update'
            ELSE 'same' END AS action,
       coalesce(trips, 0) AS trips
FROM lookup FULL JOIN edition USING (locationid) LEFT JOIN ${zone_traffic} USING (locationid)
