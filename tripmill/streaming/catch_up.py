"""Incrementally ingest new monthly files into the lake and load them into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from tripmill.ingest.loading import refresh_trip_table
from tripmill.schemas import SERVICES, Service
from tripmill.session import run_concurrently
from tripmill.sinks.lake import Lake
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.monthly import latest_by_month
from tripmill.streaming.arrivals import FileStream, Batch


def catch_up(
    spark: SparkSession,
    source: str,
    lake_root: str,
    service: Service,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest a service's new files, including late arrivals, and return all its rows in the lake.

    A reissued file overwrites its month, unless the lake already has a later version.
    """
    lake = Lake(spark, lake_root)
    checkpoint_dir = f"{lake_root}/progress/{service.name}"

    def ingest_batch(batch: Batch) -> None:
        latest_files = latest_by_month(batch.paths).values()
        run_concurrently(
            spark, lambda file: lake.land_file(file, service), latest_files
        )

    FileStream(
        spark, source, checkpoint_dir, [service], files_per_batch, with_reissues=True
    ).consume(ingest_batch)
    return lake.read(service).select(*service.file_schema.names)


def catch_up_trip_tables(
    source: str,
    lake: Lake,
    warehouse: Warehouse,
    services: Sequence[Service] = SERVICES,
    files_per_batch: int | None = None,
) -> None:
    """Run ``catch_up`` per service and refresh its trip table to match a full load of the lake."""

    def ingest_and_refresh(service: Service) -> None:
        catch_up(lake.spark, source, lake.root, service, files_per_batch)
        refresh_trip_table(lake, warehouse, service)

    run_concurrently(lake.spark, ingest_and_refresh, services)


def describe_files(trips: DataFrame, service: Service) -> DataFrame:
    """Return the row count, null pickup count and pickup time range of each ingested file."""
    return trips.groupBy(lit(service.name).alias("service"), "source_month").agg(
        count("*").alias("row_count"),
        count_if(isnull(service.pickup)).alias("null_pickups"),
        F.min(service.pickup).alias("first_pickup"),
        F.max(service.pickup).alias("last_pickup"),
    )
