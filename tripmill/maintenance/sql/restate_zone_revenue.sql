SELECT pickup_zone AS revenue_zone,
       date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
       service_type,
       count(*) FILTER (NOT corrected) AS old_trips,
       count(*) FILTER (corrected) AS new_trips,
       sum(total_amount) FILTER (NOT corrected) AS old_total,
       sum(total_amount) FILTER (corrected) AS new_total,
       coalesce(new_total, 0) - coalesce(old_total, 0) AS total_change
FROM (SELECT *, false AS corrected FROM ${fact_trips}
      UNION ALL
      SELECT *, true FROM ${corrected_fact})
GROUP BY 1, 2, 3
HAVING old_trips <> new_trips OR old_total IS DISTINCT FROM new_total
