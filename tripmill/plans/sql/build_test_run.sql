WITH kept AS (
    SELECT service_type, tripid
    FROM ${staged_trips}
    QUALIFY row_number() OVER (PARTITION BY service_type ORDER BY tripid) <= 100
)
SELECT * FROM ${fact_trips} SEMI JOIN kept USING (service_type, tripid)
