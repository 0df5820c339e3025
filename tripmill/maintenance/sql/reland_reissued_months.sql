SELECT service, source_month, issue_no, count(*) AS row_count,
       sum(passenger_count)::BIGINT AS passengers,
       sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9))) AS total_amount
FROM (SELECT 'yellow' AS service, * FROM ${latest_yellow_issues}
      UNION ALL BY NAME
      SELECT 'green' AS service, * FROM ${latest_green_issues})
GROUP BY ALL
