"""Trip reports: demand patterns, payment types and fares."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    floor,
    greatest,
    hour,
    lit,
    weekday,
    when,
)

from tripmill.functions import money
from tripmill.functions.trips import (
    card_tip_rate,
    pickup_month,
    has_plausible_distance,
    has_plausible_duration,
    trip_duration_seconds,
)
from tripmill.operators.running import order_statistics
from tripmill.operators.sizing import broadcast_if_small
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import filter_by_pickup_period, with_service_type
from tripmill.plans.revenue import mean_passengers, trip_count
from tripmill.plans.zones import known_zones
from tripmill.schemas import AIRPORT_RATES, FHV, SERVICES

AIRPORT_SERVICE_ZONE = "Airport"

# Maps each payment type code to the name of its count column.
_PAYMENT_COLUMNS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown_payment",
    6: "voided_trip",
}


def trip_report(fact: DataFrame) -> DataFrame:
    """Return trip count, mean passengers and mean distance by service, pickup borough and month."""
    avg_distance = money.ratio(F.sum("trip_distance"), F.count("trip_distance"))
    return fact.groupBy("service_type", "pickup_borough", pickup_month()).agg(
        trip_count().alias("trips"),
        mean_passengers().alias("avg_passenger_count"),
        avg_distance.alias("avg_trip_distance"),
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Return trip counts per payment type and the tip rate, by service, pickup borough and month.

    The tip rate only includes card payments, because cash tips aren't recorded.
    """
    payment_type = col("payment_type")
    counts = [
        count_if(payment_type == code).alias(name)
        for code, name in _PAYMENT_COLUMNS.items()
    ]
    unmapped_count = F.count("*") - count_if(payment_type.isin(list(_PAYMENT_COLUMNS)))
    return fact.groupBy("service_type", "pickup_borough", pickup_month()).agg(
        *counts,
        unmapped_count.alias("undecoded"),
        card_tip_rate().alias("card_tip_rate"),
    )


def fare_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of positive fares per service and month."""

    def make_rank_fn(
        percentile: int, round_fn: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda count: round_fn((count - 1) * percentile / 100) + 1

    def interpolate(percentile: int) -> Column:
        lower, upper = (
            col(f"{side}_{percentile}").cast("double") for side in ("below", "above")
        )
        fraction = (col("value_count") - 1) * percentile % 100 / 100
        return (lower + (upper - lower) * fraction).alias(f"fare_p{percentile}")

    rank_fns = {
        f"below_{percentile}": make_rank_fn(percentile, floor)
        for percentile in percentiles
    }
    rank_fns |= {
        f"above_{percentile}": make_rank_fn(percentile, ceil)
        for percentile in percentiles
    }
    group_keys = ("service_type", "pickup_month")
    fares_df = fact.filter("fare_amount > 0").select(
        "service_type", pickup_month(), "fare_amount"
    )
    return order_statistics(fares_df, group_keys, "fare_amount", rank_fns).select(
        *group_keys, col("value_count").alias("trips"), *map(interpolate, percentiles)
    )


def airport_report(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue from and to each airport, by the borough at the trip's other end.

    A trip with an airport at both ends counts in both directions.
    """
    airports_df = (
        known_zones(zones)
        .filter(col("service_zone") == AIRPORT_SERVICE_ZONE)
        .select(col("locationid").alias("airport_locationid"))
    )
    endpoints_df = fact.selectExpr(
        "*",
        "stack(2, 'from', pickup_locationid, dropoff_borough, 'to', dropoff_locationid, "
        "pickup_borough) AS (direction, airport_locationid, other_borough)",
    )
    return (
        endpoints_df.join(
            broadcast_if_small(airports_df), "airport_locationid", "left_semi"
        )
        .groupBy("service_type", "airport_locationid", "direction", "other_borough")
        .agg(
            trip_count().alias("trips"),
            count_if(col("ratecodeid").isin(*AIRPORT_RATES)).alias(
                "airport_rate_trips"
            ),
            money.total("total_amount").alias("revenue"),
            money.total("tolls_amount").alias("tolls"),
        )
    )


def market_share(
    fact: DataFrame, fhv_fact: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each service's pickup count and share by zone and month.

    Ties for ``top_service`` are broken alphabetically.
    """
    columns = ("service_type", "pickup_locationid", "pickup_datetime")
    pickups_df = fact.select(*columns).unionByName(
        with_service_type(fhv_fact, FHV).select(*columns)
    )
    trip_counts = {
        service.name: count_if(col("service_type") == service.label)
        for service in SERVICES
    }
    max_count = greatest(*trip_counts.values())
    top_service = coalesce(
        *(when(trip_counts[name] == max_count, name) for name in sorted(trip_counts))
    )
    return (
        filter_by_pickup_period(pickups_df, period)
        .groupBy("pickup_locationid", pickup_month())
        .agg(
            *(count.alias(f"{name}_trips") for name, count in trip_counts.items()),
            *(
                (count / trip_count()).alias(f"{name}_share")
                for name, count in trip_counts.items()
            ),
            top_service.alias("top_service"),
        )
    )


def weekly_profile(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return demand, passengers and speed by service, borough, weekday (1 is Monday) and hour.

    ``trips_per_day`` is averaged over every occurrence of the weekday in ``period``, including days
    without trips. Speed is total miles divided by total hours, for trips where both are plausible.
    """
    weekday_counts = Counter(day.isoweekday() for day in period.days())
    num_days = element_at(
        lit([weekday_counts[n] for n in range(1, 8)]), col("pickup_weekday")
    )
    is_plausible = has_plausible_distance() & has_plausible_duration()
    miles = F.sum(when(is_plausible, col("trip_distance")))
    hours = F.sum(when(is_plausible, trip_duration_seconds())) / 3600
    group_keys = ("service_type", "pickup_borough", "pickup_weekday", "pickup_hour")
    return (
        filter_by_pickup_period(fact, period)
        .withColumn("pickup_weekday", weekday("pickup_datetime") + 1)
        .withColumn("pickup_hour", hour("pickup_datetime"))
        .groupBy(*group_keys)
        .agg(
            trip_count().alias("trips"),
            (trip_count() / num_days).alias("trips_per_day"),
            mean_passengers().alias("avg_passenger_count"),
            money.ratio(miles, hours).alias("miles_per_hour"),
        )
    )
