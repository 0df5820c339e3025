"""The revenue table: one row per pickup zone name, month and service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from tripmill.functions import money
from tripmill.functions.clock import month_start
from tripmill.plans.descriptions import with_column_comments
from tripmill.plans.facts import FACT_TRIPS
from tripmill.sinks.warehouse import Warehouse

MONTHLY_ZONE_REVENUE = "dm_monthly_zone_revenue"
REVENUE_KEY = ("revenue_zone", "revenue_month", "service_type")

# Maps each published revenue column to the fact column it sums.
REVENUE_COMPONENTS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}
_MEASURES = (*REVENUE_COMPONENTS.values(), "passenger_count", "trip_distance")


def group_by_zone_month(fact: DataFrame, *extra_keys: str) -> GroupedData:
    """Group trips by ``REVENUE_KEY`` and any ``extra_keys``.

    Zones are grouped by name, so ids that share a name are aggregated together.
    """
    return fact.groupBy(
        col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
        *extra_keys,
    )


def revenue_sums() -> list[Column]:
    """Return the exact sum of each revenue component; null if all of a group's values are null."""
    return [
        F.sum(source_column).alias(name)
        for name, source_column in REVENUE_COMPONENTS.items()
    ]


def trip_count() -> Column:
    """Count trips. Trip ids are never null, so counting rows avoids having to compute them."""
    return count("*")


def mean_passengers() -> Column:
    """Return the mean passenger count, ignoring nulls."""
    return avg("passenger_count")


def mean_distance() -> Column:
    """Return the mean trip distance to nine decimal places, ignoring nulls."""
    return money.mean("trip_distance")


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate revenue components, trip counts and averages by zone, month and service.

    The ``montly`` misspelling is preserved because dashboards depend on these column names.
    """
    return group_by_zone_month(fact).agg(
        *revenue_sums(),
        trip_count().alias("total_monthly_trips"),
        mean_passengers().alias("avg_montly_passenger_count"),
        mean_distance().alias("avg_montly_trip_distance"),
    )


def compute_revenue_deltas(fact: DataFrame) -> DataFrame:
    """Compute each group's sums and counts separately for added and ``withdrawn`` trips."""
    return group_by_zone_month(fact, "withdrawn").agg(
        trip_count().alias("n_trips"),
        *(money.total(money.to_numeric(name)).alias(name) for name in _MEASURES),
        *(count(name).alias(f"n_{name}") for name in _MEASURES),
    )


def merge_revenue_deltas(deltas: DataFrame) -> DataFrame:
    """``monthly_zone_revenue`` of the trips that are left after all ``revenue_bookings``."""

    def net_count(name: str) -> Column:
        return expr(f"sum(if(withdrawn, -n_{name}, n_{name}))")

    def net_total(name: str) -> Column:
        added = expr(f"sum(if(withdrawn, 0, {name}))")
        withdrawn = expr(f"sum(if(withdrawn, {name}, 0))")
        return when(net_count(name) > 0, money.subtract(added, withdrawn))

    avg_passengers = money.ratio(
        net_total("passenger_count"), net_count("passenger_count")
    )
    avg_distance = money.divide(net_total("trip_distance"), net_count("trip_distance"))
    return (
        deltas.groupBy(*REVENUE_KEY)
        .agg(
            *(
                net_total(source_column).alias(name)
                for name, source_column in REVENUE_COMPONENTS.items()
            ),
            net_count("trips").alias("total_monthly_trips"),
            avg_passengers.alias("avg_montly_passenger_count"),
            avg_distance.alias("avg_montly_trip_distance"),
        )
        .filter("total_monthly_trips > 0")
    )


def build_monthly_zone_revenue(warehouse: Warehouse) -> DataFrame:
    """Rebuild the stored revenue table from the stored fact table."""
    return warehouse.store(
        with_column_comments(monthly_zone_revenue(warehouse.table(FACT_TRIPS))),
        MONTHLY_ZONE_REVENUE,
        description="Revenue, trips and averages per pickup zone name, month and service.",
    )
