"""Diff reissued (corrected) monthly files and load them into the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, least, lit

from tripmill.functions import money
from tripmill.functions.columns import matches_any_combination
from tripmill.operators.rows import conform_to_schema, drop_null_rows
from tripmill.operators.sizing import broadcast_if_small
from tripmill.schemas import Service
from tripmill.sinks.lake import Lake
from tripmill.sinks.partitioned import collect_partitions
from tripmill.sinks.scratch import materialize, scratch_tables
from tripmill.sources.monthly import issue_rank

_FILE_VERSION_KEY = ("source_month", "issue_no")


def overwrite_reissued_months(
    lake: Lake, service: Service, reissued_df: DataFrame
) -> None:
    """Overwrite each reissued ``source_month`` with its latest version, cast to the declared schema.

    A month is skipped if the lake already has a newer version. The lake is overwritten by calendar
    month, so rows from files dated on other days of the same month are carried over.
    """
    reissued_df = conform_to_schema(reissued_df, service.issue_schema)
    incoming_versions = dict(sorted(collect_partitions(reissued_df, _FILE_VERSION_KEY)))
    existing_df = lake.read(
        service, {month.replace(day=1) for month in incoming_versions}
    )
    existing_versions = dict(
        existing_df.groupBy("source_month").agg(F.max("issue_no")).collect()
    )
    updates = {
        month: n
        for month, n in incoming_versions.items()
        if n >= issue_rank(existing_versions.get(month))
    }

    existing_df = lake.read(service, {month.replace(day=1) for month in updates})
    unchanged_df = existing_df.filter(
        ~matches_any_combination(["source_month"], zip(updates))
    ).drop("file_month")
    with scratch_tables(lake.spark) as store:
        latest_df = reissued_df.filter(
            matches_any_combination(_FILE_VERSION_KEY, updates.items())
        )
        lake.land_rows(latest_df.unionByName(store(unchanged_df)), service)


def summarize_file_versions(lake: Lake, service: Service) -> DataFrame:
    """Return the file version stored in the lake for each month, with control totals."""
    return (
        lake.read(service)
        .groupBy(lit(service.name).alias("service"), "source_month")
        .agg(
            F.max("issue_no").alias("issue_no"),
            count("*").alias("row_count"),
            F.sum("passenger_count").alias("passengers"),
            F.sum(money.to_numeric("total_amount")).alias("total_amount"),
        )
    )


def diff_file_versions(versions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows each reissue keeps, removes and adds relative to the previous version.

    ``versions_df`` contains original files (null ``issue_no``) and reissues. Files are compared as
    multisets of rows over ``columns``, so a changed row counts as one removal and one addition. Only
    reissued months are scanned, and a single aggregation counts each distinct row on both sides.
    """
    previous_version = lag("issue_no").over(
        Window.partitionBy("source_month").orderBy("issue_no")
    )
    diff_sides = materialize(
        drop_null_rows(versions_df, "issue_no")
        .select(*_FILE_VERSION_KEY)
        .distinct()
        .withColumn("predecessor", previous_version)
        .selectExpr(
            "source_month AS month",
            "issue_no AS reissue",
            "stack(2, true, issue_no, false, predecessor) AS (is_new, file)",
        )
    )
    join_condition = expr("source_month = month AND issue_no <=> file")
    row_counts = (
        versions_df.filter(
            matches_any_combination(
                ["source_month"], collect_partitions(diff_sides, ["month"])
            )
        )
        .join(broadcast_if_small(diff_sides), join_condition)
        .groupBy("source_month", "reissue", *columns)
        .agg(count_if("is_new").alias("new"), count_if(~col("is_new")).alias("old"))
    )
    unchanged_count = least("old", "new")
    return row_counts.groupBy("source_month", col("reissue").alias("issue_no")).agg(
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(col("old") - unchanged_count).alias("removed_rows"),
        F.sum(col("new") - unchanged_count).alias("added_rows"),
    )
