SELECT *, NULL::INTEGER AS issue_no FROM yellow_tripdata
UNION ALL BY NAME
SELECT * REPLACE (TRY_CAST(round(passenger_count) AS BIGINT) AS passenger_count,
                  TRY_CAST(round(ratecodeid) AS BIGINT) AS ratecodeid)
FROM yellow_reissued
