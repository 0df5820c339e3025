SELECT revenue_month, service_type, sum(COLUMNS('^revenue_monthly_')),
       sum(total_monthly_trips)::BIGINT AS total_monthly_trips
FROM ${monthly_zone_revenue} GROUP BY ALL
