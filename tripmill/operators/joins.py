"""Null-safe and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    last,
    lit,
    sequence,
    struct,
    when,
)

from tripmill.functions.clock import HOUR, time_bucket
from tripmill.operators.rows import drop_null_rows
from tripmill.operators.sizing import broadcast_if_small
from tripmill.sinks.scratch import materialize

CROWDED_ROWS = 100_000
_TOLERANCES_PER_BUCKET = 24


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` like ``DataFrame.join``, but with null-safe equality."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


def join_next_event(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Forward as-of join: match each row to its key's first event at or up to ``tolerance`` after it.

    Both DataFrames must have the ``keys`` and ``time_col`` columns. The match is added as the struct
    ``next``, which contains the event's time and other columns, or null if there is no match. Ties
    between simultaneous events are broken by those other columns in ascending order.

    To avoid generating row-event pairs, each time bucket is scanned independently, with events just
    past its end replicated into it. Skewed buckets (over ``CROWDED_ROWS`` rows and events for one
    key) are first aggregated to distinct timestamps, which bounds a task's work by the timestamp
    resolution. Skewed buckets are detected eagerly, so both inputs are read more than once.
    """
    event_cols = [name for name in events.columns if name not in (*keys, time_col)]
    ts = col(time_col)
    bucket_width = max(tolerance * _TOLERANCES_PER_BUCKET, HOUR)
    buckets = sequence(
        time_bucket(ts - lit(tolerance), bucket_width), time_bucket(ts, bucket_width)
    )
    bucketed_events = drop_null_rows(events, *keys, time_col).select(
        *keys,
        time_col,
        struct(time_col, *event_cols).alias("next"),
        explode(buckets).alias("_slot"),
    )
    bucketed_left = left.withColumns(
        {"_slot": time_bucket(ts, bucket_width), "_asked": lit(True)}
    )
    combined = bucketed_left.unionByName(bucketed_events, allowMissingColumns=True)

    bucket_keys = ["_slot", *keys]
    ts_keys = [time_col, "_slot", *keys]
    skewed_buckets = (
        combined.groupBy(*bucket_keys).count().filter(col("count") > CROWDED_ROWS)
    )
    skewed_buckets = broadcast_if_small(materialize(skewed_buckets))
    unskewed, skewed = (
        join_null_safe(combined, skewed_buckets, bucket_keys, how)
        for how in ("anti", "semi")
    )
    lookahead_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(desc(time_col), desc_nulls_last("next"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def fill_next_event(df: DataFrame) -> DataFrame:
        next_event = last("next", ignorenulls=True).over(lookahead_window)
        return df.withColumn("next", next_event).filter("_asked").drop("_asked")

    timestamps = skewed.groupBy(*ts_keys).agg(
        expr("min(next) next"), expr("max(_asked) _asked")
    )
    skewed_matches = (
        skewed.filter("_asked")
        .drop("_asked", "next")
        .join(fill_next_event(timestamps), ts_keys, "left")
    )
    next_in_range = when(
        col(f"next.{time_col}") - ts <= lit(tolerance), col("next")
    ).alias("next")
    left_cols = [name for name in left.columns if name not in (*keys, time_col)]
    return (
        fill_next_event(unskewed)
        .unionByName(skewed_matches)
        .select(time_col, *keys, *left_cols, next_in_range)
    )
