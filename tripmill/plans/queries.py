"""Queries that each build one model from a dataset in an isolated scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.facts import FACT_TRIPS, build_fact_trips, read_fact
from tripmill.plans.fhv import build_fact_fhv_trips
from tripmill.plans.revenue import build_monthly_zone_revenue
from tripmill.plans.staging import publish_staging_view
from tripmill.plans.zones import build_dim_zones
from tripmill.schemas import FHV, GREEN, TAXI_SERVICES, YELLOW
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import open_dataset


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view ``stg_green_tripdata``: one typed, keyed row per green trip."""
    return publish_staging_view(open_dataset(spark, data_dir, GREEN), GREEN)


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_yellow_tripdata`` view: one typed, keyed row per yellow trip."""
    return publish_staging_view(open_dataset(spark, data_dir, YELLOW), YELLOW)


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension table: every zone, with the green taxi service zone relabelled."""
    return build_dim_zones(open_dataset(spark, data_dir))


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: green and yellow trips with pickup and dropoff boroughs and zones."""
    return _build_fact(open_dataset(spark, data_dir, *TAXI_SERVICES))


def build_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for a test run, which stages at most 100 trips per service."""
    return _build_fact(open_dataset(spark, data_dir, *TAXI_SERVICES), test_run=True)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue table: exact sums, trip counts and averages per zone, month and service.

    The fact table has no other consumers here, so it is published as a view.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.publish_frame(read_fact(spark, data_dir), FACT_TRIPS)
    return build_monthly_zone_revenue(warehouse)


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the for-hire fact table: distinct trips with their dispatch base and both zones."""
    return build_fact_fhv_trips(open_dataset(spark, data_dir, FHV))


def _build_fact(warehouse: Warehouse, test_run: bool = False) -> DataFrame:
    for service in TAXI_SERVICES:
        publish_staging_view(warehouse, service, test_run)
    build_dim_zones(warehouse)
    return build_fact_trips(warehouse)
