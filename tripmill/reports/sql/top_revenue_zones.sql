WITH ranked AS (
    SELECT service_type, revenue_month, revenue_zone, revenue_monthly_total_amount AS revenue,
           rank() OVER (PARTITION BY service_type, revenue_month ORDER BY revenue DESC)::INTEGER
               AS zone_rank
    FROM ${monthly_zone_revenue}
    WHERE year(revenue_month) IN (2019, 2020) AND revenue IS NOT NULL
)
SELECT this.*, prior.zone_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS prior
  ON prior.service_type = this.service_type
 AND prior.revenue_zone IS NOT DISTINCT FROM this.revenue_zone
 AND prior.revenue_month + INTERVAL 1 MONTH = this.revenue_month
WHERE this.zone_rank <= 10
