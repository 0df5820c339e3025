"""Run each streaming job on a replay of a dataset's monthly files in a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.ingest.loading import describe_dates
from tripmill.operators.rows import union_all
from tripmill.schemas import FHV, GREEN, SERVICES, TAXI_SERVICES, YELLOW, Service
from tripmill.session import run_concurrently
from tripmill.sinks.lake import Lake
from tripmill.sinks.scratch import new_scratch_path
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import read_zones
from tripmill.sources.replay import replay_monthly_files, replay_reissues
from tripmill.streaming.catch_up import catch_up, catch_up_trip_tables, describe_files
from tripmill.streaming.competition import track_competition
from tripmill.streaming.dedup import deduplicate_arrivals
from tripmill.streaming.monitor import monitor_quality
from tripmill.streaming.month_close import close_months
from tripmill.streaming.revenue import maintain_revenue
from tripmill.streaming.windows import base_sessions, zone_demand_windows

# A replay starts with a multi-year backlog, so process six months of files per batch.
REPLAY_MONTHS = 6


def catch_up_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files of all three services in small batches and summarize each file."""
    source, folder = _replay(spark, data_dir, *SERVICES)

    def ingest(service: Service) -> DataFrame:
        return describe_files(catch_up(spark, source, folder, service), service)

    return union_all(run_concurrently(spark, ingest, SERVICES))


def catch_up_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files, then their corrections, and summarize the trip tables by date."""
    source = replay_monthly_files(spark, data_dir, *SERVICES)
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    catch_up_trip_tables(source, lake, warehouse)
    replay_reissues(spark, data_dir, source, *TAXI_SERVICES)
    catch_up_trip_tables(source, lake, warehouse)
    return union_all(describe_dates(warehouse, service) for service in SERVICES)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per yellow taxi trip key, from the first batch that contains it."""
    source, folder = _replay(spark, data_dir, YELLOW)
    return deduplicate_arrivals(spark, source, folder, YELLOW, REPLAY_MONTHS).select(
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "total_amount",
        "source_month",
    )


def stream_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue table, updated incrementally with each batch."""
    source, folder = _replay(spark, data_dir, *TAXI_SERVICES)
    return maintain_revenue(
        spark, source, folder, read_zones(spark, data_dir), REPLAY_MONTHS
    )


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow taxi pickups and passengers per zone in one-hour sliding windows."""
    source, folder = _replay(spark, data_dir, YELLOW)
    zones = read_zones(spark, data_dir)
    return zone_demand_windows(spark, source, folder, YELLOW, zones, REPLAY_MONTHS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current data quality status of each monthly taxi file."""
    source, folder = _replay(spark, data_dir, *TAXI_SERVICES)
    return monitor_quality(
        spark, source, folder, read_zones(spark, data_dir), REPLAY_MONTHS
    )


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's booked yellow taxi total and its post-close adjustments."""
    source, folder = _replay(spark, data_dir, YELLOW)
    return close_months(spark, source, folder, YELLOW, REPLAY_MONTHS)


def stream_base_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions for each dispatch base."""
    source, folder = _replay(spark, data_dir, FHV)
    return base_sessions(spark, source, folder, REPLAY_MONTHS)


def stream_taxi_fhv_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green taxi pickups and the FHV pickups near them in time, per zone and day."""
    source, folder = _replay(spark, data_dir, GREEN, FHV)
    return track_competition(spark, source, folder, GREEN, REPLAY_MONTHS)


def _replay(spark: SparkSession, data_dir: str, *services: Service) -> tuple[str, str]:
    """Publish the services' files and return the source folder and a scratch folder for the job."""
    return replay_monthly_files(spark, data_dir, *services), new_scratch_path(
        spark, "stream"
    )
