"""Skew-resistant running totals, and the counts and ranks derived from them.

A plain window sorts all rows of a key in one task. These operators split each key's sort range into
blocks and sum each block independently, so only block subtotals go through a per-key window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log1p,
    sequence,
    signum,
    struct,
    unix_micros,
    when,
)

from tripmill.functions.clock import HOUR, MICROSECOND, from_utc_ntz, time_bucket
from tripmill.functions.columns import any_of

_BLOCKS_PER_E_FOLD = 64
_LAST_BLOCK = 2**63 - 1
_COPIES_PER_RUN = 10_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_id: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Sum ``sum_cols`` per key and ``order_col`` value, then compute running totals in that order.

    Returns one row per key and value. Each summed column ``x`` produces ``x`` (the sum at that
    value), ``x_so_far`` (the inclusive running total) and ``x_overall`` (the total for the key).
    ``block_id`` must be a non-decreasing function of ``order_col``. Null keys compare equal.
    """
    value_totals = (
        df.groupBy(*keys, order_col)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_cols))
        .withColumns(
            {"_block": coalesce(block_id, lit(_LAST_BLOCK)), "_key": struct(*keys)}
        )
    )
    key_window = Window.partitionBy("_key")
    preceding_blocks_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = value_totals.groupBy("_block", "_key").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    block_offsets = subtotals.select(
        "_block",
        "_key",
        *(
            F.sum(name).over(preceding_blocks_window).alias(f"{name}_carried")
            for name in sum_cols
        ),
        *(F.sum(name).over(key_window).alias(f"{name}_overall") for name in sum_cols),
    )
    block_window = (
        Window.partitionBy("_block", "_key")
        .orderBy(asc_nulls_last(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def cumulative_sum(name: str) -> Column:
        return coalesce(f"{name}_carried", lit(0)) + F.sum(name).over(block_window)

    return value_totals.join(block_offsets, ["_block", "_key"]).select(
        *keys,
        order_col,
        *sum_cols,
        *(cumulative_sum(name).alias(f"{name}_so_far") for name in sum_cols),
        *(f"{name}_overall" for name in sum_cols),
    )


def running_totals_over_time(
    df: DataFrame, keys: Sequence[str], time_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` ordered by a wall-clock timestamp, using one-hour blocks."""
    return running_totals(df, keys, time_col, time_bucket(time_col, HOUR), sum_cols)


def number_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str = "rn"
) -> DataFrame:
    """Add 1-based row numbers per key, ordered by ``time_col`` (nulls last), then the other columns.

    Duplicate rows are numbered as one consecutive run, and long runs are split across tasks.
    """
    other_cols = [column for column in df.columns if column not in (*keys, time_col)]
    sort_key = struct(isnull(time_col).alias("_untimed"), time_col, *other_cols).alias(
        "_row"
    )
    unit_counts = df.select(*keys, sort_key, lit(1).alias("rows"))
    first_row_number = expr("rows_so_far - rows + 1")
    last_row_number = col("rows_so_far")
    run_end = least(col("_run") + _COPIES_PER_RUN - 1, last_row_number)
    return (
        running_totals(
            unit_counts, keys, "_row", time_bucket(f"_row.{time_col}", HOUR), ["rows"]
        )
        .select(*keys, "_row.*", "rows", "rows_so_far")
        .withColumn(
            "_run",
            explode(sequence(first_row_number, last_row_number, lit(_COPIES_PER_RUN))),
        )
        .repartition("_run", *keys)
        .select(*df.columns, explode(sequence("_run", run_end)).alias(output_col))
    )


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``rows``, ``rows_so_far`` and ``rows_overall`` per key and value of a numeric column.

    Nulls are excluded. Blocks are log-scaled, which suits amounts, durations and scores.
    """
    value = col(value_col).cast("double")
    block_id = floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_E_FOLD)
    unit_counts = df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, lit(1).alias("rows")
    )
    return running_totals(unit_counts, keys, value_col, block_id, ["rows"])


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics over each key's non-null values.

    ``rank_fns`` maps each output column to a function that takes the key's value count and returns
    a 1-based rank. The result contains the keys, ``value_count`` and those output columns.
    """
    cumulative_count = col("rows_so_far")
    total_count = col("rows_overall")
    agg_exprs = [
        F.min(when(cumulative_count >= rank_fn(total_count), col(value_col))).alias(
            name
        )
        for name, rank_fn in rank_fns.items()
    ]
    distribution = cumulative_counts(df, keys, value_col)
    return distribution.groupBy(*keys).agg(
        F.max(total_count).alias("value_count"), *agg_exprs
    )


def nearest_rank(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return the rank function ``ceil(count * numerator / denominator)`` for ``order_statistics``."""
    return lambda count: ceil(count * numerator / denominator)


def sum_in_time_range(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    count_cols: Sequence[str],
    sum_col: str,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Compute a rolling sum over a time range, equivalent to an aggregated range join.

    Returns one row per key and timestamp at which any of ``count_cols`` is non-zero, with their sums
    and ``nearby``: the key's sum of ``sum_col`` over the inclusive range ``[ts - before, ts + after]``.
    This is the difference of two running totals, so the work is linear regardless of how many rows
    fall in the range. Each time bucket (``slot``) is processed independently, with values just
    outside its bounds replicated into it. The result stays partitioned by key and ``slot``.
    """
    bucket_width = max(before + after, HOUR)
    ts = col(time_col)
    timestamp_totals = df.groupBy(time_col, *keys).agg(
        *(F.sum(name).alias(name) for name in dict.fromkeys([*count_cols, sum_col]))
    )
    row_bucket = time_bucket(ts, bucket_width)
    in_range = sequence(
        time_bucket(ts - lit(after), bucket_width),
        time_bucket(ts + lit(before), bucket_width),
    )
    buckets = when(col(sum_col) != 0, in_range).otherwise(array(row_bucket))
    bucket_window = Window.partitionBy("slot", *keys).orderBy("_micros")

    def sum_up_to(offset: timedelta) -> Column:
        frame = bucket_window.rangeBetween(
            Window.unboundedPreceding, offset // MICROSECOND
        )
        return coalesce(F.sum(sum_col).over(frame), lit(0))

    return (
        timestamp_totals.withColumns(
            {"_home": row_bucket, "_micros": unix_micros(from_utc_ntz(ts))}
        )
        .withColumn("slot", explode(buckets))
        .withColumn("nearby", sum_up_to(after) - sum_up_to(-before - MICROSECOND))
        .filter(
            (col("slot") == col("_home"))
            & any_of(col(name) != 0 for name in count_cols)
        )
        .select(*keys, "slot", time_col, *count_cols, "nearby")
    )
