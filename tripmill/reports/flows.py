"""Trip flow reports: origin-destination matrix, net flow per zone and demand spikes.

Each report pre-aggregates trips before applying window functions, so window partitions hold only a
few counts per zone or hour, regardless of trip volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    unix_date,
    weekday,
    when,
)

from tripmill.functions.clock import day_of, hour_start
from tripmill.functions.trips import pickup_date, pickup_month
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import ROUTE_KEY, filter_by_pickup_period
from tripmill.reports.revenue import trips_and_revenue


def route_matrix(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Compute each route's monthly trips, revenue, share of origin trips and return trips."""
    trips = col("trips")
    origin_window = Window.partitionBy("pickup_month", "pickup_locationid")
    pair_window = Window.partitionBy(
        "pickup_month", least(*ROUTE_KEY), greatest(*ROUTE_KEY)
    )
    is_same_zone = col("pickup_locationid") == col("dropoff_locationid")
    return_trips = when(is_same_zone, trips).otherwise(
        F.sum(trips).over(pair_window) - trips
    )
    return (
        filter_by_pickup_period(fact, period)
        .groupBy(pickup_month(), *ROUTE_KEY)
        .agg(*trips_and_revenue())
        .withColumn("share_of_origin", trips / F.sum(trips).over(origin_window))
        .withColumn("return_trips", return_trips)
    )


def net_flow(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Count departures and arrivals per zone and hour, with the running net flow since midnight."""
    events = fact.selectExpr(
        "stack(2, false, pickup_locationid, pickup_datetime, true, dropoff_locationid, "
        "dropoff_datetime) AS (arriving, locationid, time)"
    )
    is_arrival = col("arriving")
    day_window = Window.partitionBy("locationid", day_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        events.filter(period.contains("time"))
        .groupBy("locationid", hour_start("time").alias("hour_start"))
        .agg(
            count_if(~is_arrival).alias("departures"),
            count_if(is_arrival).alias("arrivals"),
        )
        .withColumn(
            "day_balance", F.sum(expr("arrivals - departures")).over(day_window)
        )
    )


def daily_pickups(fact: DataFrame, period: Period) -> DataFrame:
    """Count ``trips`` per pickup zone and date in ``period``, omitting dates with no trips."""
    grouped = filter_by_pickup_period(fact, period).groupBy(
        "pickup_locationid", pickup_date()
    )
    return grouped.agg(count("*").alias("trips"))


def demand_spikes(
    fact: DataFrame,
    weeks: int = 8,
    min_score: float = 3,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Find statistically significant spikes of at least twice a zone's baseline daily pickups.

    ``baseline`` is the mean for the same weekday over the preceding ``weeks`` weeks, so the first
    weeks of the period are excluded. ``score`` is the excess over the baseline in Poisson standard
    deviations, and must be at least ``min_score``.
    """
    lookback_window = (
        Window.partitionBy("pickup_locationid", weekday("pickup_date"))
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-7 * weeks, -7)
    )
    trips = col("trips")
    baseline = col("baseline")
    return (
        daily_pickups(fact, period)
        .withColumn(
            "baseline", coalesce(F.sum(trips).over(lookback_window), lit(0)) / weeks
        )
        .withColumn("score", (trips - baseline) / sqrt(baseline + 1))
        .filter(col("pickup_date") >= period.start + timedelta(weeks=weeks))
        .filter((col("score") >= min_score) & (trips >= 2 * baseline))
    )
