"""Run data quality checks on raw taxi rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from tripmill.functions.columns import true_condition_names
from tripmill.operators.sizing import broadcast_if_small
from tripmill.quality.suite import ERROR, PASS, WARN
from tripmill.schemas import GREEN, PAYMENT_TYPES, TAXI_SERVICES
from tripmill.sinks.partitioned import BatchLedger, PartitionedTable
from tripmill.streaming.arrivals import FileStream, Batch

RULES = ("null_vendor", "orphan_pickup", "orphan_dropoff", "bad_payment")
_FILE_KEY = ("service_type", "source_month")


def monitor_quality(
    spark: SparkSession,
    source: str,
    folder: str,
    zones: DataFrame,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a quality status for each monthly file and a table of invalid rows."""
    empty_df = flag_violations(Batch(spark).records(), zones)
    invalid_rows = BatchLedger(
        spark, f"{folder}/offenders", empty_df.drop(*RULES).schema
    )
    violation_counts = BatchLedger(
        spark, f"{folder}/tallies", _count_violations(empty_df).schema
    )
    schema = _compute_file_statuses(violation_counts.read()).schema
    file_statuses = PartitionedTable(
        spark, f"{folder}/verdicts", schema, ["service_type"]
    )

    def process_batch(batch: Batch) -> None:
        flagged_df = flag_violations(batch.records(), zones)
        invalid_rows.record(flagged_df.filter("broken_rules != ''"), batch.number)
        violation_counts.record(_count_violations(flagged_df), batch.number)
        file_statuses.write(_compute_file_statuses(violation_counts.read()))

    FileStream(spark, source, folder, TAXI_SERVICES, files_per_batch).consume(
        process_batch
    )
    return file_statuses.read()


def flag_violations(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a flag column for each of ``RULES`` and list the violated rules in ``broken_rules``."""
    joined_df = records
    for column in ("pulocationid", "dolocationid"):
        zone_ids = broadcast_if_small(
            zones.select(col("locationid").alias(f"listed_{column}"))
        )
        joined_df = joined_df.join(
            zone_ids, col(column) == col(f"listed_{column}"), "left"
        )
    flags = {
        "null_vendor": isnull("vendorid"),
        "orphan_pickup": isnotnull("pulocationid") & isnull("listed_pulocationid"),
        "orphan_dropoff": isnotnull("dolocationid") & isnull("listed_dolocationid"),
        "bad_payment": ~col("payment_type").isin(*PAYMENT_TYPES),
    }
    new_columns = flags | {"broken_rules": true_condition_names(flags)}
    return joined_df.withColumns(new_columns).select(*records.columns, *new_columns)


def _count_violations(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.groupBy(*_FILE_KEY).agg(
        count("*").alias("row_count"),
        *(count_if(rule).alias(rule) for rule in RULES),
        count_if(col("broken_rules") != "").alias("bad_rows"),
    )


def _compute_file_statuses(counts_df: DataFrame) -> DataFrame:
    """Sum the violation counts per file and assign a status.

    As in the staging checks, only an unmatched dropoff zone in a green taxi file is an error.
    """
    metrics = ("row_count", *RULES, "bad_rows")
    is_error = (col("service_type") == GREEN.label) & (col("orphan_dropoff") > 0)
    status = when(is_error, ERROR).when(col("bad_rows") > 0, WARN).otherwise(PASS)
    totals_df = counts_df.groupBy(*_FILE_KEY).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return totals_df.withColumn("status", status)
