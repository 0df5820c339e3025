WITH numbers AS (
    SELECT service_type, source_month,
           nullif(COLUMNS('id$|count|distance|payment|amount|extra|tax|surcharge')::DOUBLE, 'NaN')
    FROM ${meter_records}
)
SELECT service_type, source_month, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS missing_count,
       count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT value) AS distinct_count,
       min(value) AS min_value,
       max(value) AS max_value
FROM numbers
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (service_type, source_month))))
GROUP BY ALL
