"""Ingestion jobs, each run against a dataset using its own scratch lake and warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.ingest import loading
from tripmill.ingest.build import BUILD_REPORT, build_warehouse
from tripmill.ingest.landing import describe_months, land_months
from tripmill.ingest.lookups import land_zone_file, load_zone_lookup
from tripmill.operators.rows import conform_to_schema
from tripmill.period import REPORTING_PERIOD
from tripmill.plans.models import raise_first_error
from tripmill.schemas import FHV, GREEN, SERVICES, YELLOW, ZONE_SCHEMA, Service
from tripmill.sinks.lake import Lake
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import (
    ZONE_LOOKUP,
    read_all_file_versions,
    read_table,
    table_path,
)
from tripmill.sources.replay import replay_monthly_files, replay_zone_file


def ingest_yellow_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the yellow files for the reporting period and summarize each month in the lake."""
    return _ingest_months(spark, data_dir, YELLOW)


def ingest_green_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the green files for the reporting period and summarize each month in the lake."""
    return _ingest_months(spark, data_dir, GREEN)


def ingest_fhv_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the for-hire files for the reporting period and summarize each month in the lake."""
    return _ingest_months(spark, data_dir, FHV)


def ingest_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the downloaded zone file to Parquet in the lake."""
    zones = land_zone_file(replay_zone_file(spark, data_dir), Lake.scratch(spark))
    return conform_to_schema(zones, ZONE_SCHEMA)


def load_zone_lookup_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded zone file into a warehouse table with decimal IDs."""
    return load_zone_lookup(Warehouse.scratch(spark), replay_zone_file(spark, data_dir))


def load_yellow_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the yellow trip table from the lake, partitioned by pickup date."""
    return _load_warehouse(spark, data_dir, YELLOW)


def load_green_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the green trip table from the lake, partitioned by pickup date."""
    return _load_warehouse(spark, data_dir, GREEN)


def load_fhv_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the for-hire trip table from the lake, partitioned by pickup date."""
    return _load_warehouse(spark, data_dir, FHV)


def conform_yellow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of the yellow files, casting each one to the declared types."""
    return read_all_file_versions(spark, data_dir, YELLOW)


def conform_green_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of the green files, casting each one to the declared types."""
    return read_all_file_versions(spark, data_dir, GREEN)


def read_pickup_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2019, 2, 27, 18),
    end: datetime = datetime(2019, 4, 2, 6),
) -> DataFrame:
    """Read the yellow trips in a pickup time range from the date-partitioned table."""
    warehouse = Warehouse.scratch(spark)
    loading.write_by_pickup_date(
        warehouse, read_table(spark, data_dir, YELLOW.table), YELLOW
    )
    return loading.read_pickup_range(warehouse, YELLOW, start, end)


def build_warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entire warehouse from monthly files and return the build report."""
    source = replay_monthly_files(spark, data_dir, *SERVICES)
    zone_lookup = table_path(data_dir, ZONE_LOOKUP)
    warehouse = Warehouse.scratch(spark)
    result = build_warehouse(
        source, zone_lookup, Lake.scratch(spark), warehouse, REPORTING_PERIOD
    )
    raise_first_error(result.relations)
    return warehouse.table(BUILD_REPORT)


def _ingest_months(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    lake = Lake.scratch(spark)
    land_months(
        replay_monthly_files(spark, data_dir, service), lake, service, REPORTING_PERIOD
    )
    return describe_months(lake, service, REPORTING_PERIOD)


def _load_warehouse(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    lake = Lake.scratch(spark)
    lake.land_rows(read_table(spark, data_dir, service.table), service)
    return loading.load_trip_table(lake, Warehouse.scratch(spark), service)
