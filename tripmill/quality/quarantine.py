"""Quarantine implausible trips and record their rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tripmill.functions.columns import true_condition_names
from tripmill.functions.trips import (
    MAX_AMOUNT,
    has_plausible_distance,
    has_plausible_duration,
)
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import FACT_TRIPS
from tripmill.sinks.warehouse import Warehouse

CLEAN_TRIPS = "clean_trips"
QUARANTINED_TRIPS = "quarantined_trips"


def rejection_reasons(period: Period = REPORTING_PERIOD) -> Column:
    """Return the comma-separated rules a fact row violates, or an empty string if it is valid."""

    def is_false_or_null(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    fare = col("fare_amount")
    total = col("total_amount")
    return true_condition_names(
        {
            "bad_amount": is_false_or_null(
                fare.between(0, MAX_AMOUNT) & total.between(0, MAX_AMOUNT)
            ),
            "bad_distance": is_false_or_null(has_plausible_distance()),
            "bad_duration": ~has_plausible_duration(),
            "missing_time": isnull("pickup_datetime") | isnull("dropoff_datetime"),
            "out_of_period": ~period.contains("pickup_datetime"),
        }
    )


def quarantine_trips(
    warehouse: Warehouse, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Split the fact table into clean and quarantine tables, and return the quarantined trips.

    A single partitioned write populates both, so the fact table is scanned once and the two tables
    stay consistent.
    """
    fact = warehouse.table(FACT_TRIPS)
    flagged = fact.withColumn("reasons", rejection_reasons(period))
    target_table = when(col("reasons") == "", CLEAN_TRIPS).otherwise(QUARANTINED_TRIPS)
    output_path = f"{warehouse.root}/judged_trips"
    flagged.withColumn("verdict", target_table).write.save(
        output_path,
        "parquet",
        "overwrite",
        partitionBy="verdict",
        partitionOverwriteMode="static",
    )
    for name, schema in {
        CLEAN_TRIPS: fact.schema,
        QUARANTINED_TRIPS: flagged.schema,
    }.items():
        warehouse.register_external(f"{output_path}/verdict={name}", name, schema)
    return warehouse.table(QUARANTINED_TRIPS)
