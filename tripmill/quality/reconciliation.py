"""Reconcile row counts and amounts between the raw taxi data and the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    rank,
    struct,
    when,
)

from tripmill.functions import money
from tripmill.operators.rows import drop_null_rows
from tripmill.plans.facts import with_route
from tripmill.plans.staging import DEDUP_ORDER, TRIP_KEY
from tripmill.plans.zones import join_both_zones

_FILE_KEY = ("service_type", "source_month")


def reconcile(
    records: DataFrame, zones: DataFrame, unstaged: Sequence[str] = ()
) -> DataFrame:
    """Count meter records and sum their billed totals by source file and outcome (``fate``).

    Rows with a null vendor are ``no_vendor``. Rows dropped by deduplication are ``copy`` (an exact
    duplicate of the retained row) or ``key_clash``. Retained rows are ``unknown_pickup``,
    ``unknown_dropoff`` or ``in_fact``. ``unstaged`` lists additional raw columns that must match
    for a row to count as an exact duplicate.

    To avoid skew, the dropped rows of a hot key are never shuffled to one partition. Every row with
    a vendor is first counted as ``key_clash`` directly from the scan; offsetting adjustments then
    reclassify the retained rows and their exact duplicates.
    """
    amount = money.to_numeric("total_amount").alias("amount")
    initial_outcome = when(isnull("vendorid"), "no_vendor").otherwise("key_clash")
    initial = records.select(
        *_FILE_KEY, amount, initial_outcome.alias("fate"), lit(1).alias("rows")
    )

    def make_adjustment(outcome: Column, row_delta: Column) -> Column:
        return struct(outcome.alias("fate"), row_delta.alias("rows"))

    retained_outcome = (
        when(isnull("pickup_borough"), "unknown_pickup")
        .when(isnull("dropoff_borough"), "unknown_dropoff")
        .otherwise("in_fact")
    )
    row_count = col("rows")
    retained_count = col("surviving")
    entries = array(
        make_adjustment(lit("key_clash"), -row_count),
        make_adjustment(retained_outcome, retained_count),
        make_adjustment(lit("copy"), row_count - retained_count),
    )
    retained = join_both_zones(
        with_route(_count_survivors_by_file(records, unstaged)), zones, "left"
    )
    adjustments = retained.select(*_FILE_KEY, amount, inline(entries)).filter(
        row_count != 0
    )

    amount_count = F.sum(when(isnotnull("amount"), row_count))
    return (
        initial.unionByName(adjustments)
        .groupBy(*_FILE_KEY, "fate")
        .agg(
            F.sum(row_count).alias("row_count"),
            when(amount_count > 0, F.sum(money.multiply("amount", row_count))).alias(
                "total_amount"
            ),
        )
        .filter("row_count > 0")
    )


def _count_survivors_by_file(records: DataFrame, unstaged: Sequence[str]) -> DataFrame:
    """Count occurrences (``rows``) of each trip key's top-ranked values per source file.

    ``surviving`` is 1 for the earliest file containing those values and 0 for the others.
    """
    order = (*DEDUP_ORDER, *unstaged)
    variants = (
        drop_null_rows(records, "vendorid")
        .groupBy(*TRIP_KEY, *order, "source_month")
        .agg(count("*").alias("rows"))
    )
    trip_window = Window.partitionBy(*TRIP_KEY)
    ranked = variants.withColumn(
        "rank", rank().over(trip_window.orderBy(*map(asc_nulls_last, order)))
    )
    is_earliest = col("source_month") == F.min("source_month").over(trip_window)
    return ranked.filter("rank = 1").withColumn("surviving", is_earliest.cast("bigint"))
