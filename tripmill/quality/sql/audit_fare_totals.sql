WITH gaps AS (
    SELECT service_type, vendorid, pickup_month,
           total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                    improvement_surcharge, congestion_surcharge]) AS gap,
           abs(gap) >= 0.01 AS mismatched
    FROM ${dated_trips}
    WHERE total_amount IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY service_type, vendorid, pickup_month, gap) AS alike
    FROM gaps
)
SELECT service_type, vendorid, pickup_month,
       count(*) AS trips,
       count(*) FILTER (mismatched) AS mismatched_trips,
       coalesce(sum(gap) FILTER (mismatched), 0) AS net_gap,
       first(gap ORDER BY alike DESC, gap) FILTER (mismatched) AS commonest_gap
FROM counted GROUP BY ALL
