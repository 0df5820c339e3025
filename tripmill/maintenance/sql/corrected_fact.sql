-- The fact table with each month's last issue standing in for the trip tables.
WITH yellow AS ${latest_yellow_issues}, green AS ${latest_green_issues}
SELECT * FROM (
    WITH yellow_tripdata AS (FROM yellow),
         green_tripdata AS (SELECT *, NULL::DOUBLE AS ehail_fee FROM green)
    SELECT * FROM ${fact_trips}
)
