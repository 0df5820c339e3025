-- The trips picked up in the reporting period.
SELECT * FROM ${dated_trips} WHERE year(pickup_datetime) IN (2019, 2020)
