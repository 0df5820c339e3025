SELECT strftime(month, '%Y-%m') AS file_month,
       strftime(month, 'raw/green_tripdata/%Y') AS year_folder,
       strftime(month, 'green_tripdata_%Y_%m') AS table_label,
       if(count(source_month) > 0, 'landed', 'missing') AS status,
       count(source_month) AS row_count,
       min(lpep_pickup_datetime) AS first_pickup,
       max(lpep_pickup_datetime) AS last_pickup
FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) AS calendar(month)
LEFT JOIN green_tripdata ON date_trunc('month', source_month) = month
GROUP BY month
