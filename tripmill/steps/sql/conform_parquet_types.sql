WITH yellow AS ${conform_yellow_types}, green AS ${conform_green_types}
SELECT * EXCLUDE (other_fee) FROM (
    WITH yellow_tripdata AS (FROM yellow),
         green_tripdata AS (SELECT *, NULL::DOUBLE AS ehail_fee FROM green)
    SELECT * FROM ${meter_records}
)
WHERE issue_no IS NOT NULL
