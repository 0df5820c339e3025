"""Column-level data quality checks on raw records, showing the issues staging must handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.staging import TRIP_KEY, read_meter_records
from tripmill.quality import rules
from tripmill.quality.queries import ACCEPTED_CODES, staging_check_suite
from tripmill.quality.suite import worst_status_by_model
from tripmill.sources.dataset import read_zones

_ZONE_IDS = ("pulocationid", "dolocationid")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup times that a vendor reports more than once."""
    records = read_meter_records(spark, data_dir)
    return rules.unique(records, "pickup_datetime", by=["service_type", "vendorid"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a null zone ID."""
    violations = rules.not_null(read_meter_records(spark, data_dir), _ZONE_IDS)
    return violations.select(*TRIP_KEY, "column_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a zone ID that is missing from the zone lookup."""
    records = read_meter_records(spark, data_dir)
    zones = read_zones(spark, data_dir)
    violations = rules.relationships(records, _ZONE_IDS, zones, "locationid")
    return violations.select(*TRIP_KEY, "column_name", "bad_value")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undocumented code values in each monthly file."""
    records = read_meter_records(spark, data_dir)
    return rules.accepted_values(
        records, ACCEPTED_CODES, by=["service_type", "source_month"]
    )


def check_suite_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most severe status per staging view across the ten declared checks."""
    return worst_status_by_model(staging_check_suite(spark, data_dir))
