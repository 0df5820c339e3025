SELECT revenue_zone, revenue_month, service_type, total_monthly_trips AS trips
FROM ${monthly_zone_revenue}
