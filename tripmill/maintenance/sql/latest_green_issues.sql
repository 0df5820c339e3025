SELECT * FROM ${conform_green_types}
QUALIFY issue_no IS NOT DISTINCT FROM max(issue_no) OVER (PARTITION BY source_month)
