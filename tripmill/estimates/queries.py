"""Named queries that compute estimates from a dataset's raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.estimates import sketches
from tripmill.estimates.completeness import expected_rows
from tripmill.estimates.revenue_sample import estimate_revenue, sample_trips
from tripmill.plans.facts import read_fact, read_trip_times_and_locations
from tripmill.plans.staging import read_meter_records
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import read_pickups


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of distance, fare and total per service and borough."""
    measures = ("trip_distance", "fare_amount", "total_amount")
    return sketches.trip_quantiles(
        read_trip_times_and_locations(spark, data_dir, *measures), measures
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip keys and routes per file, year and service from stored sketches."""
    summaries = sketches.summarise_files(read_meter_records(spark, data_dir))
    return sketches.estimate_distinct_counts(
        Warehouse.scratch(spark).store(summaries, "file_summaries")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest routes across all three raw feeds."""
    return sketches.find_heavy_routes(read_pickups(spark, data_dir))


def estimate_unreported_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate completeness per service and month from historical reporting lag."""
    return expected_rows(read_pickups(spark, data_dir))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly revenue and its standard error per service from a stored trip sample."""
    sample = sample_trips(read_fact(spark, data_dir))
    return estimate_revenue(Warehouse.scratch(spark).store(sample, "trip_sample"))
