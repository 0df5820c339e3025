"""Steps that transform raw rows into staged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripmill.functions.clock import period_label
from tripmill.functions.trips import pickup_date
from tripmill.operators.rows import project, drop_null_rows, union_all
from tripmill.operators.running import number_rows
from tripmill.plans.facts import with_service_type
from tripmill.plans.staging import (
    STAGED_COLUMNS,
    TRIP_KEY,
    read_meter_records,
    stage_trips,
    deduplicate_trips,
)
from tripmill.schemas import CHARGES, GREEN, TAXI_SERVICES, YELLOW
from tripmill.sources.dataset import read_reissues, read_trips


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both taxi services' rows with standardized column names."""
    return read_meter_records(spark, data_dir)


def constant_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's trip type, which is always street hail for yellow taxis."""
    return read_meter_records(spark, data_dir).select(*TRIP_KEY, "trip_type")


def filter_vendor_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with a null vendor ID ahead of deduplication."""
    return drop_null_rows(read_meter_records(spark, data_dir), "vendorid")


def row_number_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each trip key, ordered by dropoff time."""
    records = filter_vendor_not_null(spark, data_dir).select(
        *TRIP_KEY, "dropoff_datetime"
    )
    return number_rows(records, TRIP_KEY, "dropoff_datetime")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by trip key, before any columns are cast."""
    return deduplicate_trips(read_meter_records(spark, data_dir)).drop("source_month")


def limit_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with the test run limit of 100 per taxi service."""
    return union_all(
        with_service_type(
            stage_trips(read_trips(spark, data_dir, service), service, test_run=True),
            service,
        )
        for service in TAXI_SERVICES
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ``tripid`` surrogate key for each record."""
    return _select_staged_columns(spark, data_dir, "tripid")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the distance and monetary columns to decimals."""
    return _select_staged_columns(
        spark, data_dir, "trip_distance", *CHARGES, "total_amount"
    )


def decode_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's payment type code and description."""
    return _select_staged_columns(
        spark, data_dir, "payment_type", "payment_type_description"
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the counts and codes that reissued yellow files store as doubles or narrow integers."""
    reissues = read_reissues(spark, data_dir, YELLOW)
    return reissues.select(
        YELLOW.pickup, "passenger_count", "ratecodeid", "payment_type"
    )


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the timezone-aware timestamps in reissued green files to wall-clock timestamps."""
    return read_reissues(spark, data_dir, GREEN).select(
        "vendorid", GREEN.pickup, GREEN.dropoff
    )


def extract_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per service and pickup date partition."""
    grouped = read_meter_records(spark, data_dir).groupBy("service_type", pickup_date())
    return grouped.agg(count("*").alias("row_count"))


def format_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per service and source month, formatted as file, table and folder labels."""
    patterns = {
        "file_label": "yyyy-MM",
        "table_label": "yyyy_MM",
        "folder_label": "yyyy",
    }
    labels = [
        period_label("source_month", fmt).alias(name) for name, fmt in patterns.items()
    ]
    grouped = read_meter_records(spark, data_dir).groupBy("service_type", *labels)
    return grouped.agg(count("*").alias("row_count"))


def _select_staged_columns(
    spark: SparkSession, data_dir: str, *column_names: str
) -> DataFrame:
    columns = {name: STAGED_COLUMNS[name] for name in column_names}
    return project(read_meter_records(spark, data_dir), columns, *TRIP_KEY)
