"""Readers for datasets: directories that archive source files as one ``<table>.parquet`` per feed.

``<service>_tripdata`` contains all monthly files for a service, identified by ``source_month``.
``<service>_reissued`` contains its corrected files, identified by ``source_month`` and
``issue_no``. ``zone_lookup`` is the current zone table, and ``zone_csv`` contains the raw lines of
the most recently downloaded zone file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmill.operators.rows import union_all
from tripmill.schemas import SERVICES, ZONE_SCHEMA, Service
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.parquet import read_conformed, read_declared

ZONE_LOOKUP = "zone_lookup"
ZONE_CSV = "zone_csv"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{table_name}.parquet"


def reissue_path(data_dir: str, service: Service) -> str:
    """Return the path of a service's reissued files in the dataset."""
    return table_path(data_dir, f"{service.name}_reissued")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Read the declared columns and ``source_month`` from a service's original files."""
    return spark.read.schema(service.file_schema).parquet(
        table_path(data_dir, service.table)
    )


def read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the service, source month, pickup time and zone IDs of all three services' raw rows."""
    return union_all(
        read_trips(spark, data_dir, service).select(
            lit(service.name).alias("service"),
            "source_month",
            col(service.pickup).alias("pickup_datetime"),
            "pulocationid",
            "dolocationid",
        )
        for service in SERVICES
    )


def read_reissues(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Read a service's reissued files, cast to the declared types."""
    return read_conformed(
        spark, [reissue_path(data_dir, service)], service.issue_schema
    )


def read_all_file_versions(
    spark: SparkSession, data_dir: str, service: Service
) -> DataFrame:
    """Read both original (null ``issue_no``) and reissued files, cast to the declared types."""
    paths = [table_path(data_dir, service.table), reissue_path(data_dir, service)]
    return read_conformed(spark, paths, service.issue_schema)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full zone lookup, including unknown zones."""
    return read_declared(spark, table_path(data_dir, ZONE_LOOKUP), ZONE_SCHEMA)


def open_dataset(spark: SparkSession, data_dir: str, *services: Service) -> Warehouse:
    """Return a scratch warehouse with the zone lookup and services' trips as external tables."""
    warehouse = Warehouse.scratch(spark)
    schemas = {ZONE_LOOKUP: ZONE_SCHEMA} | {
        service.table: service.schema for service in services
    }
    for table_name, schema in schemas.items():
        warehouse.register_external(
            table_path(data_dir, table_name), table_name, schema
        )
    return warehouse
