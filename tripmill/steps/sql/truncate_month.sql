SELECT tripid, service_type, pickup_month::TIMESTAMP AS revenue_month FROM ${dated_trips}
