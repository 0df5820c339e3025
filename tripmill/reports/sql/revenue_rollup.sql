WITH levels AS (
    SELECT (3 - bit_count(grouping(service_type, pickup_borough, pickup_zone)))::INTEGER AS depth,
           service_type, pickup_borough, pickup_zone, count(*) AS trips,
           coalesce(sum(total_amount), 0) AS revenue, count(DISTINCT pickup_date) AS active_days
    FROM ${dated_trips}
    GROUP BY ROLLUP (service_type, pickup_borough, pickup_zone)
)
SELECT child.*, child.revenue / nullif(parent.revenue, 0) AS share_of_parent
FROM levels AS child
LEFT JOIN levels AS parent
  ON parent.depth = child.depth - 1
 AND (parent.depth < 1 OR parent.service_type = child.service_type)
 AND (parent.depth < 2 OR parent.pickup_borough = child.pickup_borough)
