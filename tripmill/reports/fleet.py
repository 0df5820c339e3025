"""Fleet utilization reports: concurrent trips, wait times between trips and minimum fleet size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tripmill.functions.clock import day_of, day_start, seconds_between, time_bucket
from tripmill.functions.trips import (
    has_positive_duration,
    pickup_date,
    has_plausible_duration,
)
from tripmill.operators.joins import join_next_event
from tripmill.operators.running import sum_in_time_range
from tripmill.operators.sizing import broadcast_if_small
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import FACT_KEY, ROUTE_KEY, filter_by_pickup_period
from tripmill.sinks.scratch import Materializer, materialize, scratch_tables

_BUCKET_DURATION = timedelta(minutes=5)


def peak_concurrency(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Compute peak concurrent trips per service and day, and when the peak was first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Counts per time bucket give the
    exact concurrency at bucket boundaries and an upper bound within each bucket. Only the few
    buckets whose bound reaches the day's highest boundary value can contain the peak, so the
    sweep-line pass runs on those alone.
    """
    trips = filter_by_pickup_period(fact, period).filter(has_plausible_duration())
    with scratch_tables(fact.sparkSession) as store:
        intervals = store(
            trips.select("service_type", "pickup_datetime", "dropoff_datetime")
        )
        return materialize(_daily_peaks(intervals, store))


def _daily_peaks(trips: DataFrame, store: Materializer) -> DataFrame:
    events = _start_and_end_events(trips).withColumn(
        "span", time_bucket("time", _BUCKET_DURATION)
    )
    day_key = ("service_type", "trip_date")
    delta = col("change")
    day_window = Window.partitionBy(*day_key)

    candidate_buckets = store(
        events.groupBy(*day_key, "span")
        .agg(F.sum(delta).alias("change"), count_if(delta > 0).alias("starts"))
        .withColumn("at_start", F.sum(delta).over(day_window.orderBy("span")) - delta)
        .withColumn("highest_edge", F.max("at_start").over(day_window))
        .filter("starts > 0 AND at_start + starts >= highest_edge")
        .select(*day_key, "span", "at_start")
    )
    running_delta = F.sum(delta).over(
        Window.partitionBy(*day_key, "span").orderBy("time")
    )
    return (
        events.join(broadcast_if_small(candidate_buckets), [*day_key, "span"])
        .groupBy(*candidate_buckets.columns, "time")
        .agg(F.sum(delta).alias("change"))
        .withColumn("under_way", col("at_start") + running_delta)
        .filter("under_way > 0")
        .groupBy(*day_key)
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.min(struct(-col("under_way"), "time"))["time"].alias("peak_at"),
        )
    )


def _start_and_end_events(trips: DataFrame) -> DataFrame:
    """Explode trips into +1/-1 ``change`` events, with an extra +1 at midnight if they cross it."""
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")

    def make_event(time: Column, delta: Column) -> Column:
        return struct(
            time.alias("time"), day_of(time).alias("trip_date"), delta.alias("change")
        )

    events = array(
        make_event(pickup, lit(1)),
        make_event(day_start(dropoff), (day_of(dropoff) > day_of(pickup)).cast("int")),
        make_event(dropoff, lit(-1)),
    )
    return trips.select("service_type", inline(events)).filter("change != 0")


def next_pickups(
    fact: DataFrame, max_wait: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Join each trip to its service's next pickup in the dropoff zone, within ``max_wait``."""
    columns = (*FACT_KEY, *ROUTE_KEY, "pickup_datetime", "dropoff_datetime")
    trips = materialize(fact.filter(has_positive_duration()).select(*columns))
    dropoffs = trips.selectExpr(
        "service_type",
        "dropoff_locationid AS zone",
        "dropoff_datetime AS time",
        "tripid",
    )
    pickups = trips.selectExpr(
        "service_type", "pickup_locationid AS zone", "pickup_datetime AS time", "tripid"
    )
    return join_next_event(
        dropoffs, pickups, ["zone", "service_type"], "time", max_wait
    ).select(
        "service_type",
        "tripid",
        col("zone").alias("dropoff_locationid"),
        col("next.tripid").alias("next_tripid"),
        seconds_between("time", "next.time").alias("wait_seconds"),
    )


def minimum_fleet(
    fact: DataFrame,
    max_wait: timedelta = timedelta(minutes=30),
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute the exact minimum number of vehicles needed to serve each service's daily trips.

    A vehicle can take a pickup in its last dropoff zone for up to ``max_wait`` after the dropoff.
    Zones are therefore independent, and assigning the longest-idle vehicle is optimal in each.
    A zone's state is ``vehicles``, the number added so far, and ``unavailable``, which is
    ``vehicles`` minus those still waiting. Each timestamp with dropoffs or pickups updates it::

        unavailable = max(unavailable - dropoffs, vehicles - recent dropoffs) + pickups
        vehicles    = max(vehicles, unavailable)

    This update is a multiplication by a 2x2 transition matrix in max-plus algebra. The product is
    associative, so short time buckets are reduced in parallel and then combined.
    """
    keys = ("service_type", "pickup_date", "zone")
    events = (
        filter_by_pickup_period(fact, period)
        .filter(has_positive_duration())
        .select("*", pickup_date())
        .selectExpr(
            "service_type",
            "pickup_date",
            "stack(2, pickup_locationid, pickup_datetime, 1, 0, dropoff_locationid, "
            "dropoff_datetime, 0, 1) AS (zone, time, pickups, dropoffs)",
        )
    )
    count_cols = ("pickups", "dropoffs")
    counts = sum_in_time_range(
        events, keys, "time", count_cols, "dropoffs", max_wait, timedelta(0)
    )
    net_pickups = expr("pickups - dropoffs")
    shortfall = expr("pickups - nearby")
    transition = array(net_pickups, shortfall, net_pickups, greatest(shortfall, lit(0)))
    steps = counts.withColumns(
        {"matrix": transition, "span": time_bucket("time", _BUCKET_DURATION)}
    )
    per_zone = _compose_steps(
        _compose_steps(steps, (*keys, "slot", "span"), "time"), keys, "span"
    )
    vehicle_count = expr("greatest(matrix[2], matrix[3])")
    return per_zone.groupBy("service_type", "pickup_date").agg(
        F.sum("pickups").alias("trips"), F.sum(vehicle_count).alias("vehicles")
    )


def _compose_steps(steps: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Sum ``pickups`` and take the max-plus product of the ``matrix`` values for each key.

    Matrices are stored row-major and applied in ``order_by`` order.
    """

    def max_plus_multiply(acc: Column, matrix: Column) -> Column:
        elements = [
            greatest(
                matrix[2 * row] + acc[column], matrix[2 * row + 1] + acc[2 + column]
            )
            for row in (0, 1)
            for column in (0, 1)
        ]
        return when(acc.isNull(), matrix).otherwise(array(*elements))

    sorted_matrices = sort_array(collect_list(struct(order_by, "matrix")))["matrix"]
    product = aggregate(
        sorted_matrices, lit(None).cast("array<bigint>"), max_plus_multiply
    )
    return steps.groupBy(*keys).agg(
        F.sum("pickups").alias("pickups"), product.alias("matrix")
    )
