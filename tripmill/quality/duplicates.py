"""Duplicate trip analysis beyond the deduplication done in staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, nanvl, when
from pyspark.sql.types import DoubleType

from tripmill.functions import macros, money
from tripmill.operators.dedup import SortPreference, deduplicate_by_preference
from tripmill.operators.rows import drop_null_rows
from tripmill.plans.facts import ROUTE_KEY
from tripmill.schemas import GREEN, YELLOW, Service

# Unlike the trip id, this key distinguishes different trips with the same pickup time.
WIDE_KEY = (
    "service_type",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)
LATEST_FILE_WINS: SortPreference = {
    "source_month": "greatest",
    "total_amount": "greatest",
    "payment_type": "least",
}


def deduplicate(
    records: DataFrame,
    keys: Sequence[str] = WIDE_KEY,
    preference: SortPreference = LATEST_FILE_WINS,
) -> DataFrame:
    """Return one row per key with its preferred values and its record count as ``copies``.

    Records with a null vendor are dropped. NaN is treated as null, so it never outranks a value.
    """

    def nan_to_null(name: str) -> Column:
        is_double = isinstance(records.schema[name].dataType, DoubleType)
        return nanvl(name, lit(None)).alias(name) if is_double else col(name)

    candidates = drop_null_rows(records, "vendorid").select(
        *keys, *map(nan_to_null, preference)
    )
    ordered_keys = sorted(keys, key=lambda name: name != "pickup_datetime")
    return deduplicate_by_preference(
        candidates, ordered_keys, preference, count("*").alias("copies")
    )


def fare_reversals(records: DataFrame) -> DataFrame:
    """Match refunds (negative totals) to charges for the same trip and amount.

    Each charge offsets one refund, and any remaining refunds are ``unmatched_reversals``. Both are
    counted per trip and amount, which avoids a self-join.
    """
    total = col("total")
    return (
        records.withColumn("total", money.to_numeric("total_amount"))
        .filter(total != 0)
        .groupBy(*WIDE_KEY, F.abs(total).alias("amount"))
        .agg(
            count_if(total < 0).alias("reversals"), count_if(total > 0).alias("charges")
        )
        .filter("reversals > 0")
        .withColumn("unmatched_reversals", expr("greatest(reversals - charges, 0)"))
    )


def cross_service_trips(fact: DataFrame) -> DataFrame:
    """Return the trip ids that occur in both the green and yellow services, with both totals.

    Trips are grouped by the id's source columns, so the hash is only computed for the few matches.
    """

    def service_total(service: Service) -> Column:
        total = when(col("service_type") == service.label, col("total_amount"))
        return F.max(total).alias(f"{service.name}_total")

    same_pickup, same_dropoff = (F.min(zone) == F.max(zone) for zone in ROUTE_KEY)
    trips = fact.groupBy("vendorid", "pickup_datetime").agg(
        service_total(GREEN),
        service_total(YELLOW),
        (same_pickup & same_dropoff).alias("same_route"),
        count("*").alias("services"),
    )
    tripid = expr(macros.trip_key("vendorid", "pickup_datetime")).alias("tripid")
    return trips.filter("services > 1").select(tripid, "*").drop("services")
