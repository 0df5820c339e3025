"""Load the landed files into trip tables that are partitioned by pickup date."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays
from pyspark.sql.types import DateType, StructField, StructType

from tripmill.functions.clock import (
    MICROSECOND,
    day_of,
    timestamp_ntz_literal,
    month_of,
    period_label,
)
from tripmill.functions.columns import matches_any_combination
from tripmill.functions.money import to_numeric
from tripmill.operators.rows import conform_to_schema, union_all
from tripmill.schemas import Service
from tripmill.session import run_concurrently
from tripmill.sinks.lake import Lake
from tripmill.sinks.partitioned import (
    Partition,
    PartitionedTable,
    repartition_for_write,
    collect_partitions,
)
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources import files
from tripmill.sources.monthly import month_from_label


def consolidate_months(lake: Lake, service: Service) -> str:
    """Copy a service's months from all year folders into one folder and return its path.

    The copy is cast to the declared types, so any reader can scan it with a single schema.
    The landed months are left in place. A marker file in each copied month records its source
    landing, so a later run only copies the months that have been landed since.
    """
    spark = lake.spark
    folder = f"{lake.root}/{service.name}/{service.table}"
    schema = StructType([*service.schema, StructField("file_month", DateType())])
    target = PartitionedTable(spark, folder, schema, ["file_month"])
    markers = {
        month: f"{target.folder_of((month,))}/_copy_of_{files.first_part_file(spark, landed_path)}"
        for month, landed_path in lake.landed_months(service).items()
    }
    pending_months = [
        month for month, marker in markers.items() if not files.exists(spark, marker)
    ]
    copied_months = {
        date.fromisoformat(path[-10:]) for path in files.glob(spark, f"{folder}/*=*")
    }
    stale_partitions = [
        (month,) for month in {*pending_months, *(copied_months - markers.keys())}
    ]

    target.replace(stale_partitions, lake.read(service, pending_months), clustered=True)
    run_concurrently(
        spark, lambda month: files.touch(spark, markers[month]), pending_months
    )
    return folder


def write_by_pickup_date(
    warehouse: Warehouse,
    trips: DataFrame,
    service: Service,
    inputs: Mapping | None = None,
) -> DataFrame:
    """Overwrite the service's entire trip table with the declared columns of ``trips``.

    Rows from the lake, which have a ``file_month``, are already clustered by month and are written
    to date partitions without a shuffle. Only rows picked up outside their file month are shuffled.
    """
    partition_cols = ["pickup_date"]
    from_lake = "file_month" in trips.columns
    if from_lake:
        in_month = month_of(service.pickup).eqNullSafe(col("file_month"))
        out_of_month_rows = repartition_for_write(
            _with_pickup_date(trips.filter(~in_month), service), partition_cols
        )
        rows = _with_pickup_date(trips.filter(in_month), service).unionByName(
            out_of_month_rows
        )
    else:
        rows = _with_pickup_date(trips, service)
    return warehouse.store(
        rows, service.table, partition_cols, inputs=inputs, clustered=from_lake
    )


def load_trip_table(lake: Lake, warehouse: Warehouse, service: Service) -> DataFrame:
    """Rebuild a service's trip table from an external table over its files in the lake."""
    inputs = {"landings": lake.landings(service)}
    folder = consolidate_months(lake, service)
    trips = warehouse.register_external(
        folder, f"{service.table}_external_table", service.schema
    )
    return write_by_pickup_date(warehouse, trips, service, inputs)


def refresh_trip_table(lake: Lake, warehouse: Warehouse, service: Service) -> DataFrame:
    """Incrementally refresh a service's trip table so that it matches a full load of the lake.

    Only the date partitions affected by months added, removed or replaced since the last load are
    rewritten, from the months that have rows on those dates. Falls back to a full rebuild if the
    partitions of a replaced month were never tracked.
    """
    landings = lake.landings(service)
    loaded = warehouse.inputs_of(service.table).get("landings")
    if landings == loaded:
        return warehouse.table(service.table)
    inputs = {"landings": landings}
    partitions = _track_landing_partitions(lake, warehouse, service, landings)
    changed = landings.items() ^ (loaded or {}).items()
    if loaded is None or not changed - landings.items() <= partitions.keys():
        return write_by_pickup_date(warehouse, lake.read(service), service, inputs)

    # An interrupted run may have partially loaded any earlier landing of a month.
    affected = set().union(
        *(days for (month, _), days in partitions.items() if month in dict(changed))
    )
    months = [
        month_from_label(item[0])
        for item in landings.items()
        if partitions[item] & affected
    ]
    trips = _with_pickup_date(lake.read(service, months), service).filter(
        matches_any_combination(["pickup_date"], affected)
    )
    return warehouse.replace_partitions(trips, service.table, affected, inputs)


def _track_landing_partitions(
    lake: Lake, warehouse: Warehouse, service: Service, landings: Mapping[str, str]
) -> defaultdict[tuple[str, str], set[Partition]]:
    """Update the tracking table and return the date partitions of all current and past landings.

    The table has one row per month, landing and date, so it doesn't grow with trip volume.
    """
    name = f"{service.table}_dates"
    columns = ("month", "landing", "pickup_date")
    tracking_dfs = [warehouse.table(name)] if warehouse.exists(name) else []
    tracked = (
        collect_partitions(tracking_dfs[0], columns[:2]) if tracking_dfs else set()
    )
    if untracked := dict(landings.items() - tracked):
        month = period_label("file_month", "yyyy-MM")
        landing = map_from_arrays(lit(list(untracked)), lit(list(untracked.values())))[
            month
        ]
        trips = lake.read(service, list(map(month_from_label, untracked)))
        new_rows = (
            trips.select(month, landing, day_of(service.pickup))
            .toDF(*columns)
            .distinct()
        )
        tracking_dfs = [warehouse.store(union_all([*tracking_dfs, new_rows]), name)]
    partitions = defaultdict(set)
    for month, landing, day in (
        collect_partitions(tracking_dfs[0], columns) if tracking_dfs else ()
    ):
        partitions[month, landing].add((day,))
    return partitions


def _with_pickup_date(trips: DataFrame, service: Service) -> DataFrame:
    return trips.select(
        *service.schema.names, day_of(service.pickup).alias("pickup_date")
    )


def describe_dates(warehouse: Warehouse, service: Service) -> DataFrame:
    """Return the row count, passenger count and total amount per date in a service's trip table."""
    schema = StructType.fromDDL(
        "pickup_date date, passenger_count bigint, total_amount double"
    )
    trips = conform_to_schema(warehouse.table(service.table), schema)
    return trips.groupBy(lit(service.name).alias("service"), "pickup_date").agg(
        count("*").alias("row_count"),
        F.sum("passenger_count").alias("passengers"),
        F.sum(to_numeric("total_amount")).alias("total_amount"),
    )


def read_pickup_range(
    warehouse: Warehouse, service: Service, start: datetime, end: datetime
) -> DataFrame:
    """Read the stored trips picked up in ``[start, end)``, where both bounds are wall-clock times.

    Spark can't prune date partitions from a timestamp filter, so an explicit date filter is added.
    """
    pickup = col(service.pickup)
    return warehouse.table(service.table).filter(
        col("pickup_date").between(start.date(), (end - MICROSECOND).date())
        & (pickup >= timestamp_ntz_literal(start))
        & (pickup < timestamp_ntz_literal(end))
    )
