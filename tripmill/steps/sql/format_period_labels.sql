SELECT service_type, strftime(source_month, '%Y-%m') AS file_label,
       strftime(source_month, '%Y_%m') AS table_label, strftime(source_month, '%Y') AS folder_label,
       count(*) AS row_count
FROM ${meter_records} GROUP BY ALL
