WITH quarters AS (
    SELECT service_type, pickup_borough, date_trunc('quarter', pickup_date)::DATE AS quarter_start,
           count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue
    FROM ${period_trips} GROUP BY ALL
)
SELECT this.*,
       max((this.revenue - prior.revenue) / nullif(prior.revenue, 0))
           FILTER (prior.quarter_start + INTERVAL 3 MONTH = this.quarter_start) AS quarter_growth,
       max((this.revenue - prior.revenue) / nullif(prior.revenue, 0))
           FILTER (prior.quarter_start + INTERVAL 1 YEAR = this.quarter_start) AS year_growth
FROM quarters AS this JOIN quarters AS prior USING (service_type, pickup_borough)
GROUP BY ALL
