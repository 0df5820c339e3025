WITH days AS (
    SELECT pickup_locationid, pickup_date, count(*) AS trips FROM ${dated_trips} GROUP BY ALL
),
judged AS (
    SELECT pickup_locationid, this.pickup_date, this.trips,
           coalesce(sum(prior.trips), 0) / 8 AS baseline
    FROM (SELECT *, pickup_date - 7 * unnest(range(1, 9))::INTEGER AS earlier FROM days) AS this
    LEFT JOIN days AS prior(pickup_locationid, earlier, trips) USING (pickup_locationid, earlier)
    WHERE this.pickup_date BETWEEN '2019-02-26' AND '2020-12-31'
    GROUP BY ALL
)
SELECT *, (trips - baseline) / sqrt(baseline + 1) AS score
FROM judged WHERE score >= 3 AND trips >= 2 * baseline
