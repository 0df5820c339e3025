SELECT service, source_month,
       (12 * (year(source_month) - year(pickup_datetime))
           + month(source_month) - month(pickup_datetime))::INTEGER AS lag_months,
       count(*) AS row_count,
       count(DISTINCT pickup_datetime::DATE) AS pickup_days,
       count(*) / sum(count(*)) OVER (PARTITION BY service, source_month) AS share_of_file
FROM ${all_pickups}
GROUP BY 1, 2, 3
