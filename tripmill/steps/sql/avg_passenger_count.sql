SELECT revenue_zone, revenue_month, service_type, avg_montly_passenger_count AS mean_passengers
FROM ${monthly_zone_revenue}
