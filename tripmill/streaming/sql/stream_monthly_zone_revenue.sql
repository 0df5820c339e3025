SELECT * FROM ${monthly_zone_revenue}
