SELECT service_type, tripid, count(*) AS n_records
FROM ${ranked_records}
GROUP BY ALL HAVING n_records > 1
