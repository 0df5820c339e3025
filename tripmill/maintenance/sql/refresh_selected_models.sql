WITH merged AS (SELECT locationid, borough, zone, service_zone FROM ${merge_zone_edition}),
refreshed AS (
    -- This name hides the table from the statements below, which then see the merged lookup.
    WITH zone_lookup AS (FROM merged)
    SELECT *
    FROM ${model_totals}
    LEFT JOIN (
        SELECT model, sum(failures)::BIGINT AS check_failures
        FROM ${staging_check_suite}
        GROUP BY model
    ) USING (model)
)
SELECT model, if(model LIKE 'stg%', 'kept', 'rebuilt') AS action, earlier.row_count AS old_rows,
       refreshed.row_count AS new_rows, refreshed.total_amount AS new_total, check_failures
FROM ${model_totals} AS earlier JOIN refreshed USING (model)
