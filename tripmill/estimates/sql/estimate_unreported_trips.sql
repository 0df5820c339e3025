WITH counted AS (
    SELECT service, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           greatest(date_diff('month', pickup_month, source_month), 0) AS came_at,
           date_diff('month', pickup_month, max(source_month) OVER (PARTITION BY service)) AS age,
           count(*) AS trips
    FROM ${all_pickups}
    GROUP BY service, pickup_month, source_month
    QUALIFY year(pickup_month) IN (2019, 2020) AND age >= 0
),
growth AS (
    SELECT service, step,
           sum(trips) FILTER (came_at <= step) / sum(trips) FILTER (came_at < step) AS factor
    FROM (SELECT *, unnest(range(1, age + 1)) AS step FROM counted)
    GROUP BY ALL
),
months AS (SELECT service, pickup_month, age, sum(trips)::BIGINT AS trips FROM counted GROUP BY ALL)
SELECT months.service, pickup_month, trips AS reported_rows,
       trips * coalesce(product(factor), 1) AS expected_rows,
       trips / expected_rows AS completeness
FROM months LEFT JOIN growth ON growth.service = months.service AND step > age
GROUP BY 1, 2, 3
