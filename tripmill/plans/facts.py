"""The taxi fact table: staged trips from both services with known pickup and dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmill.functions.trips import pickup_month
from tripmill.operators.rows import union_all
from tripmill.period import Period
from tripmill.plans.descriptions import with_column_comments
from tripmill.plans.staging import STAGED_COLUMNS, read_staged, staging_view_name
from tripmill.plans.zones import DIM_ZONES, join_both_zones
from tripmill.schemas import TAXI_SERVICES, Service
from tripmill.sinks.layout import sized_shuffle_partitions
from tripmill.sinks.warehouse import ReadTable, Warehouse
from tripmill.sources.dataset import read_zones

FACT_TRIPS = "fact_trips"

# Trip ids are only unique within a service, so the key needs both columns.
FACT_KEY = ("tripid", "service_type")
ROUTE_KEY = ("pickup_locationid", "dropoff_locationid")
LOCATION_COLUMNS = (
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
)

_LEADING_COLUMNS = (
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    *LOCATION_COLUMNS,
)
FACT_COLUMNS = (
    *_LEADING_COLUMNS,
    *(name for name in STAGED_COLUMNS if name not in _LEADING_COLUMNS),
)


def with_service_type(trips: DataFrame, service: Service) -> DataFrame:
    """Add a ``service_type`` column to distinguish the services after a union."""
    return trips.withColumn("service_type", lit(service.label))


def fact_trips(
    staged_df: DataFrame, zones: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build fact rows from staged trips with a ``service_type``, appending ``extra_columns``."""
    return join_both_zones(staged_df, zones).selectExpr(*FACT_COLUMNS, *extra_columns)


def build_fact_trips(warehouse: Warehouse, read: ReadTable | None = None) -> DataFrame:
    """Rebuild the stored fact table from the two staging views and the zone dimension."""
    read = read or warehouse.table
    staged_df = union_all(
        with_service_type(read(staging_view_name(service)), service)
        for service in TAXI_SERVICES
    )
    return store_fact_trips(warehouse, fact_trips(staged_df, read(DIM_ZONES)))


def store_fact_trips(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Write the fact table, partitioned by service and a hidden pickup month column.

    Deduplication has already distributed the trips evenly, and a fact row is three times the size
    of a meter record, so the write skips repartitioning at the cost of one file per task and month.
    """
    with sized_shuffle_partitions(fact):
        return warehouse.store(
            with_column_comments(fact).select("*", pickup_month()),
            FACT_TRIPS,
            partition_by=["service_type", "pickup_month"],
            hidden=["pickup_month"],
            description="Green and yellow taxi trips between known zones, with both ends' names.",
            clustered=True,
        )


def read_stored_fact(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the stored trips picked up in ``period``, pruning partitions for other months."""
    partition_filter = col("pickup_month").between(
        period.start.replace(day=1), period.last_day
    )
    pruned_df = warehouse.with_hidden_columns(FACT_TRIPS).filter(partition_filter)
    return filter_by_pickup_period(pruned_df, period).select(*FACT_COLUMNS)


def read_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Compute a dataset's fact table on the fly. Selecting a subset of ``columns`` is cheaper."""
    columns = columns or FACT_COLUMNS
    required_columns = [
        *ROUTE_KEY,
        *(name for name in columns if name not in LOCATION_COLUMNS),
    ]
    staged_df = read_staged(spark, data_dir, *required_columns)
    return join_both_zones(staged_df, read_zones(spark, data_dir)).selectExpr(*columns)


def read_trip_times_and_locations(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Call ``read_fact`` for the service, time and location columns, plus any extra ``columns``."""
    time_columns = ("pickup_datetime", "dropoff_datetime")
    return read_fact(
        spark, data_dir, "service_type", *time_columns, *LOCATION_COLUMNS, *columns
    )


def with_route(raw_df: DataFrame) -> DataFrame:
    """Copy the raw pickup and dropoff zone ids to the column names used by the fact tables."""
    return raw_df.withColumns(
        dict(zip(ROUTE_KEY, map(col, ("pulocationid", "dolocationid"))))
    )


def filter_by_pickup_period(trips: DataFrame, period: Period) -> DataFrame:
    """Return the trips picked up within ``period``."""
    return trips.filter(period.contains("pickup_datetime"))
