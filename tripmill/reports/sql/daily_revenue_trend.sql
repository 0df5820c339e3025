WITH fact AS ${period_trips},
calendar AS (
    SELECT *, DATE '2019-01-01' + unnest(range(731))::INTEGER AS pickup_date
    FROM (SELECT DISTINCT service_type, pickup_borough FROM fact)
),
days AS (
    SELECT service_type, pickup_borough, pickup_date, count(tripid) AS trips,
           coalesce(sum(total_amount), 0) AS revenue
    FROM calendar LEFT JOIN fact USING (service_type, pickup_borough, pickup_date)
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY service_type, pickup_borough ORDER BY pickup_date
                          RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY service_type, pickup_borough, year(pickup_date)
                          ORDER BY pickup_date) AS revenue_ytd
FROM days
