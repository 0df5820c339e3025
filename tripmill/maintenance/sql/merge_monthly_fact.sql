WITH firsts AS (
    SELECT service_type, tripid, min(source_month) AS first_source_month
    FROM ${ranked_records} GROUP BY ALL
)
SELECT * FROM ${fact_trips} JOIN firsts USING (service_type, tripid)
