SELECT 'dim_zones' AS model, count(*) AS row_count, NULL AS total_amount FROM zone_lookup
UNION ALL SELECT 'stg_yellow_tripdata', count(*), sum(total_amount) FROM ${stage_yellow_trips}
UNION ALL SELECT 'stg_green_tripdata', count(*), sum(total_amount) FROM ${stage_green_trips}
UNION ALL SELECT 'fact_trips', count(*), sum(total_amount) FROM ${fact_trips}
UNION ALL SELECT 'dm_monthly_zone_revenue', count(*), sum(revenue_monthly_total_amount)
          FROM ${monthly_zone_revenue}
