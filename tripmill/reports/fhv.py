"""Reports on for-hire trips: dispatch bases, travel times and shared rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    rank,
    when,
    year,
)

from tripmill.functions.clock import month_index
from tripmill.functions.trips import (
    has_positive_duration,
    pickup_month,
    has_plausible_duration,
    trip_duration_seconds,
)
from tripmill.operators.running import (
    nearest_rank,
    order_statistics,
    running_totals_over_time,
)
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import ROUTE_KEY, filter_by_pickup_period
from tripmill.sinks.scratch import materialize

SHARED_RIDE = 1


def base_activity(fhv_fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Summarize each base's monthly activity and classify it as new, continuing or returning."""
    day_bitmask = expr("shiftleft(1L, day(pickup_datetime))")
    monthly = (
        filter_by_pickup_period(fhv_fact, period)
        .groupBy("base", pickup_month())
        .agg(
            count("*").alias("trips"),
            count_if(col("sr_flag") == SHARED_RIDE).alias("shared_trips"),
            bit_count(bit_or(day_bitmask)).cast("bigint").alias("active_days"),
            count_distinct("pickup_locationid").alias("pickup_zones"),
        )
    )
    base_window = Window.partitionBy("base").orderBy("pickup_month")
    month = month_index("pickup_month")
    gap = month - lag(month).over(base_window)
    status = (
        when(gap.isNull(), "new").when(gap == 1, "continuing").otherwise("returning")
    )
    streak_start = F.max(when(col("status") != "continuing", month)).over(base_window)
    return monthly.withColumn("status", status).withColumn(
        "streak_months", month - streak_start + 1
    )


def route_durations(
    fhv_fact: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute median and p90 duration per year and route, ranked by p90 within each origin."""
    keys = ("pickup_year", *ROUTE_KEY)
    durations = (
        filter_by_pickup_period(fhv_fact, period)
        .filter(has_plausible_duration())
        .withColumns(
            {"pickup_year": year("pickup_datetime"), "seconds": trip_duration_seconds()}
        )
    )
    percentiles = {
        "median_seconds": nearest_rank(1, 2),
        "p90_seconds": nearest_rank(9, 10),
    }
    origin_window = Window.partitionBy("pickup_year", "pickup_locationid").orderBy(
        desc("p90_seconds")
    )
    return (
        order_statistics(durations, keys, "seconds", percentiles)
        .withColumnRenamed("value_count", "trips")
        .withColumn("slow_rank", rank().over(origin_window))
    )


def shared_ride_overlaps(fhv_fact: DataFrame) -> DataFrame:
    """Count shared rides that overlap another from the same pickup zone, per base and month.

    Running totals avoid a self-join: a ride's overlap count is the number of rides that start
    before its dropoff, minus those that have ended by its pickup, minus one for the ride itself.
    """
    keys = ("base", "pickup_locationid")
    shared_rides = fhv_fact.filter(col("sr_flag") == SHARED_RIDE)
    valid_rides = shared_rides.filter(has_positive_duration())
    events = valid_rides.selectExpr(
        *keys,
        "stack(2, pickup_datetime, 1, 0, dropoff_datetime, 0, 1) AS (time, starts, ends)",
    )
    totals = materialize(
        running_totals_over_time(events, keys, "time", ["starts", "ends"])
    )
    totals_at_pickup = totals.selectExpr(
        *keys, "time AS pickup_datetime", "ends_so_far AS ended"
    )
    totals_at_dropoff = totals.selectExpr(
        *keys, "time AS dropoff_datetime", "starts_so_far - starts AS started"
    )
    overlap_count = expr("started - ended - 1")
    return (
        valid_rides.join(totals_at_pickup, ["pickup_datetime", *keys])
        .join(totals_at_dropoff, ["dropoff_datetime", *keys])
        .groupBy("base", pickup_month())
        .agg(
            count("*").alias("shared_trips"),
            count_if(overlap_count > 0).alias("matched_trips"),
            F.sum(overlap_count).alias("partners_total"),
            F.max(overlap_count).alias("partners_max"),
        )
    )
