SELECT COLUMNS('^revenue_|service_type') FROM ${monthly_zone_revenue}
