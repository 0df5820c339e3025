WITH contents AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (source_month, place))) AS content FROM ${ranked_records}
),
fates AS (
    SELECT service_type, source_month, total_amount,
           CASE WHEN place > 1 AND content IS NOT DISTINCT FROM first(content) OVER trip THEN 'copy'
                WHEN place > 1 THEN 'key_clash'
                WHEN origin.locationid IS NULL THEN 'unknown_pickup'
                WHEN target.locationid IS NULL THEN 'unknown_dropoff'
                ELSE 'in_fact' END AS fate
    FROM contents
    LEFT JOIN ${known_zones} AS origin ON origin.locationid = pulocationid
    LEFT JOIN ${known_zones} AS target ON target.locationid = dolocationid
    WINDOW trip AS (PARTITION BY service_type, tripid ORDER BY place)
    UNION ALL
    SELECT service_type, source_month, total_amount, 'no_vendor'
    FROM ${meter_records} WHERE vendorid IS NULL
)
SELECT service_type, source_month, fate, count(*) AS row_count,
       sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9))) AS total_amount
FROM fates GROUP BY ALL
