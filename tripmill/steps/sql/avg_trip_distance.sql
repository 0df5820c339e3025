SELECT revenue_zone, revenue_month, service_type, avg_montly_trip_distance AS mean_distance
FROM ${monthly_zone_revenue}
