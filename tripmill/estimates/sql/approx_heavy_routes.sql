SELECT pulocationid, dolocationid, count(*) AS estimated_trips,
       sum(count(*)) OVER ()::BIGINT AS total_trips
FROM ${all_pickups}
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY estimated_trips * 1000 >= total_trips
