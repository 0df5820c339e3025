-- The first three names hide the tables from everything below, which then sees only landed rows.
WITH yellow_tripdata AS (FROM main.yellow_tripdata WHERE year(source_month) IN (2019, 2020)),
green_tripdata AS (FROM main.green_tripdata WHERE year(source_month) IN (2019, 2020)),
fhv_tripdata AS (FROM main.fhv_tripdata WHERE year(source_month) IN (2019, 2020)),
relations(relation_name, row_count, total_amount) AS (
    SELECT 'yellow_tripdata', count(*), NULL FROM yellow_tripdata
    UNION ALL SELECT 'green_tripdata', count(*), NULL FROM green_tripdata
    UNION ALL SELECT 'fhv_tripdata', count(*), NULL FROM fhv_tripdata
    UNION ALL SELECT * FROM ${model_totals}
)
SELECT relations.*, status AS check_status
FROM relations LEFT JOIN ${worst_check_status} ON model = relation_name
