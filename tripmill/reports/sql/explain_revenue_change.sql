WITH zones AS (
    SELECT service_type, pickup_locationid, pickup_month, count(*) AS trips,
           coalesce(sum(total_amount), 0) AS revenue
    FROM ${period_trips} GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE ((pickup_month + INTERVAL 1 MONTH)::DATE AS pickup_month) FROM zones
)
SELECT service_type, pickup_month,
       sum(zones.trips)::BIGINT AS trips,
       sum(zones.revenue) AS revenue,
       coalesce(sum(zones.revenue - zones.trips * earlier.revenue / earlier.trips), 0)
           AS price_effect,
       sum(zones.revenue) - sum(earlier.revenue) AS revenue_change,
       (sum(zones.trips) / sum(earlier.trips) - 1) * sum(earlier.revenue) AS volume_effect,
       revenue_change - volume_effect - price_effect AS mix_effect
FROM zones FULL JOIN earlier USING (service_type, pickup_locationid, pickup_month)
GROUP BY 1, 2 HAVING revenue_change IS NOT NULL
