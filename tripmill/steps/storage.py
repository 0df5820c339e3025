"""Steps that read and write files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.ingest.loading import consolidate_months, write_by_pickup_date
from tripmill.operators.rows import union_all
from tripmill.period import REPORTING_PERIOD
from tripmill.plans.staging import meter_records, stage_trips
from tripmill.schemas import FHV, GREEN, TAXI_SERVICES, YELLOW, Service
from tripmill.sinks.lake import Lake
from tripmill.sinks.scratch import new_scratch_path
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import open_dataset, read_reissues, read_table, table_path
from tripmill.sources.monthly import read_months
from tripmill.sources.parquet import read_declared
from tripmill.sources.replay import replay_monthly_files
from tripmill.streaming.catch_up import catch_up


def scan_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reporting period's yellow files by file name, failing if a month is missing."""
    source_dir = replay_monthly_files(spark, data_dir, YELLOW)
    return read_months(spark, source_dir, YELLOW, REPORTING_PERIOD).drop("issue_no")


def land_monthly_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land green trips in the raw lake and return them with their ``file_month``."""
    return (
        _build_raw_lake(spark, data_dir, GREEN)
        .read(GREEN)
        .select(*GREEN.schema.names, "file_month")
    )


def incremental_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest all for-hire files and return the resulting rows."""
    source_dir = replay_monthly_files(spark, data_dir, FHV)
    return catch_up(spark, source_dir, new_scratch_path(spark, "lake"), FHV)


def consolidate_service_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the lake's yearly directories of green trips into one and read the result."""
    return read_declared(
        spark,
        consolidate_months(_build_raw_lake(spark, data_dir, GREEN), GREEN),
        GREEN.schema,
    )


def scan_yellow_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read yellow trips using the declared schema."""
    return read_declared(spark, table_path(data_dir, YELLOW.table), YELLOW.schema)


def scan_green_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read green trips using the declared schema."""
    return read_declared(spark, table_path(data_dir, GREEN.table), GREEN.schema)


def scan_fhv_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read for-hire trips using the declared schema."""
    return read_declared(spark, table_path(data_dir, FHV.table), FHV.schema)


def conform_parquet_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both taxi services' reissues, whose stored types differ, to meter records."""
    return union_all(
        meter_records(
            read_reissues(spark, data_dir, service), service, "source_month", "issue_no"
        )
        for service in TAXI_SERVICES
    )


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read for-hire trips as an external table, without copying data."""
    path = table_path(data_dir, FHV.table)
    table_name = f"{FHV.table}_external_table"
    return Warehouse.scratch(spark).register_external(path, table_name, FHV.schema)


def write_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write green trips partitioned by pickup date and return the stored rows."""
    trips = read_table(spark, data_dir, GREEN.table)
    return write_by_pickup_date(Warehouse.scratch(spark), trips, GREEN)


def scan_named_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read yellow trips by table name, as the models do."""
    return open_dataset(spark, data_dir, YELLOW).table(YELLOW.table)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of the green trips that staging drops because of a null vendor ID."""
    warehouse = open_dataset(spark, data_dir, GREEN)
    query = f"SELECT * FROM {warehouse.qualified(GREEN.table)} WHERE vendorid IS NULL"
    return warehouse.publish_view(query, "vendorless_green_trips")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged green trips as a table instead of a view."""
    staged = stage_trips(read_table(spark, data_dir, GREEN.table), GREEN)
    return Warehouse.scratch(spark).store(staged, "staged_green_trips")


def _build_raw_lake(spark: SparkSession, data_dir: str, service: Service) -> Lake:
    lake = Lake.scratch(spark)
    lake.land_rows(read_table(spark, data_dir, service.table), service)
    return lake
