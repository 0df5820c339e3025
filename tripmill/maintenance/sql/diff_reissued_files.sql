WITH issues AS (
    SELECT 'yellow' AS service, * EXCLUDE (airport_fee) FROM ${conform_yellow_types}
    UNION ALL BY NAME
    SELECT 'green' AS service, * EXCLUDE (congestion_surcharge) FROM ${conform_green_types}
),
bags AS (
    SELECT service, source_month, issue_no, content, count(*) AS copies,
           dense_rank() OVER (PARTITION BY service, source_month ORDER BY issue_no NULLS FIRST)
               AS edition
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (issue_no))) AS content FROM issues)
    GROUP BY 1, 2, 3, 4
),
files AS (
    SELECT this.service, this.source_month, this.issue_no, this.edition,
           sum(this.copies)::BIGINT AS size,
           sum(least(this.copies, coalesce(prior.copies, 0)))::BIGINT AS kept_rows
    FROM bags AS this
    LEFT JOIN bags AS prior
      ON prior.content IS NOT DISTINCT FROM this.content AND prior.edition = this.edition - 1
    GROUP BY ALL
)
SELECT service, source_month, issue_no, kept_rows,
       lag(size, 1, 0) OVER (PARTITION BY service, source_month ORDER BY edition) - kept_rows
           AS removed_rows,
       size - kept_rows AS added_rows
FROM files
QUALIFY issue_no IS NOT NULL
