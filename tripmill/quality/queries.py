"""Entry points that run the data quality checks and audits on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmill.operators.rows import drop_null_rows, union_all
from tripmill.plans.facts import FACT_KEY, FACT_TRIPS, ROUTE_KEY, read_fact
from tripmill.plans.models import build_models, raise_first_error
from tripmill.plans.staging import (
    STAGED_COLUMNS,
    TRIP_KEY,
    meter_records,
    publish_staging_view,
    read_meter_records,
    read_staged,
)
from tripmill.quality import duplicates, fares, feeds, rules
from tripmill.quality.dictionary import build_data_dictionary
from tripmill.quality.quarantine import quarantine_trips
from tripmill.quality.reconciliation import reconcile
from tripmill.quality.suite import check_staging
from tripmill.schemas import (
    GREEN,
    PAYMENT_TYPES,
    RATE_CODES,
    STORE_AND_FORWARD_FLAGS,
    TAXI_SERVICES,
    YELLOW,
)
from tripmill.sinks.layout import short_scans
from tripmill.sinks.scratch import materialize
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import open_dataset, read_pickups, read_table, read_zones

ACCEPTED_CODES = {
    "payment_type": tuple(PAYMENT_TYPES),
    "ratecodeid": RATE_CODES,
    "store_and_fwd_flag": STORE_AND_FORWARD_FLAGS,
}

# The fee column in each service's raw data that is dropped in staging.
_UNSTAGED_FEE_COLUMNS = {YELLOW: "airport_fee", GREEN: "ehail_fee"}


def staging_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten checks on the staging views and return each one's failure count and status."""
    warehouse = open_dataset(spark, data_dir, *TAXI_SERVICES)
    for service in TAXI_SERVICES:
        publish_staging_view(warehouse, service)
    return check_staging(warehouse)


def document_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data dictionary: each model column's type, description, checks and nulls."""
    warehouse = open_dataset(spark, data_dir, *TAXI_SERVICES)
    raise_first_error(build_models(warehouse))
    # Counting evaluates the staging views, where each task sorts its entire input split.
    with short_scans(spark):
        return materialize(build_data_dictionary(warehouse))


def check_unique_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs in each service's raw rows."""
    records = drop_null_rows(read_meter_records(spark, data_dir), "vendorid")
    with_trip_id = records.withColumn("tripid", expr(STAGED_COLUMNS["tripid"]))
    return rules.unique(with_trip_id, "tripid", by=["service_type"])


def check_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw taxi rows with a null vendor or pickup time, the two components of a trip ID."""
    missing = rules.not_null(
        read_meter_records(spark, data_dir), ["vendorid", "pickup_datetime"]
    )
    return missing.select(
        "service_type", "column_name", "source_month", *duplicates.WIDE_KEY[1:]
    )


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged trips whose pickup or dropoff location ID is missing from the zone lookup."""
    staged = read_staged(spark, data_dir, *FACT_KEY, *ROUTE_KEY)
    orphans = rules.relationships(
        staged, ROUTE_KEY, read_zones(spark, data_dir), "locationid"
    )
    return orphans.selectExpr(
        "service_type", "tripid", "column_name", "bad_value AS locationid"
    )


def check_accepted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undocumented payment types, rate codes and flags in the staged trips."""
    staged = read_staged(spark, data_dir, "service_type", *ACCEPTED_CODES)
    return rules.accepted_values(staged, ACCEPTED_CODES, by=["service_type"])


def dedup_trips_wide_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate taxi trips on both timestamps and both zones, keeping the latest file's row."""
    return duplicates.deduplicate(read_meter_records(spark, data_dir))


def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse, keeping unmatched refunds in the result."""
    return duplicates.fare_reversals(read_meter_records(spark, data_dir))


def find_cross_service_tripids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip IDs that appear under both services in the fact table."""
    fact = read_fact(spark, data_dir, *TRIP_KEY, *ROUTE_KEY, "total_amount")
    return duplicates.cross_service_trips(fact)


def quarantine_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips excluded from the clean table, with all their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    warehouse.publish_frame(read_fact(spark, data_dir), FACT_TRIPS)
    return quarantine_trips(warehouse).select("service_type", "tripid", "reasons")


def reconcile_raw_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts and amounts per taxi file that reach the fact table or are dropped."""
    records = union_all(
        meter_records(
            read_table(spark, data_dir, service.table),
            service,
            "source_month",
            f"{fee_col} AS fee",
        )
        for service, fee_col in _UNSTAGED_FEE_COLUMNS.items()
    )
    return reconcile(records, read_zones(spark, data_dir), unstaged=["fee"])


def audit_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips in each monthly file belong to earlier or later months."""
    return feeds.summarize_late_arrivals(read_pickups(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each taxi file's numeric columns: missing values, distinct values and range."""
    records = read_meter_records(spark, data_dir)
    return feeds.profile_columns(records, by=["service_type", "source_month"])


def find_vendor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of six hours or more in which a vendor reported no pickups."""
    return feeds.vendor_gaps(read_meter_records(spark, data_dir))


def audit_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between billed totals and the sum of their charges, by vendor and month."""
    return fares.total_mismatches(read_fact(spark, data_dir))


def fare_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare distribution."""
    fact = read_fact(spark, data_dir, "service_type", "pickup_datetime", "fare_amount")
    return fares.fare_drift(fact)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is a high outlier for their route."""
    return fares.route_outliers(
        read_fact(spark, data_dir, *FACT_KEY, *ROUTE_KEY, "fare_amount")
    )
