WITH months AS (
    SELECT service_type, pickup_month, count(*) AS trips,
           histogram(least(floor(fare_amount), 50)::INTEGER // 5) AS bins
    FROM ${period_trips}
    WHERE fare_amount >= 0
    GROUP BY ALL
),
shares AS (
    SELECT *, [(coalesce(bins[bin], 0) + 1) / (trips + 11) FOR bin IN range(11)] AS share
    FROM months
)
SELECT this.service_type, this.pickup_month, this.trips,
       list_sum([(this.share[n] - prior.share[n]) * ln(this.share[n] / prior.share[n])
                 FOR n IN range(1, 12)]) AS drift
FROM shares AS this
LEFT JOIN shares AS prior
  ON prior.service_type = this.service_type
 AND prior.pickup_month + INTERVAL 1 MONTH = this.pickup_month
