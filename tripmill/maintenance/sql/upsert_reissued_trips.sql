WITH earlier AS ${fact_trips}, later AS ${corrected_fact}
SELECT *, 'insert' AS action FROM later ANTI JOIN earlier USING (service_type, tripid)
UNION ALL
SELECT *, 'delete' FROM earlier ANTI JOIN later USING (service_type, tripid)
UNION ALL
SELECT *, 'update'
FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (service_type, tripid)
