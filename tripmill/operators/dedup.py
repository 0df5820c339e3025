"""Deterministic deduplication: the retained row never depends on input order or partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bitwise_not, col, row_number, struct
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

from tripmill.functions.clock import timestamp_ntz_literal

SortPreference = Mapping[str, Literal["least", "greatest"]]


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key by ``order_by`` (ascending, nulls last; defaults to all columns).

    Null keys compare equal. Spark applies the limit both before and after the shuffle, so even a
    heavily skewed key shuffles only one row per input partition. List the most selective key
    first so the sort can resolve most comparisons using its eight-byte prefix.
    """
    window = Window.partitionBy(*keys).orderBy(
        *map(asc_nulls_last, order_by or df.columns)
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_by_preference(
    df: DataFrame, keys: Sequence[str], preference: SortPreference, *aggregates: Column
) -> DataFrame:
    """Keep the top-ranked row per key, along with ``aggregates`` over all rows for that key.

    ``preference`` specifies, per column, whether the least or greatest value ranks first. Nulls
    always rank last, and the remaining columns break ties. This runs as a single two-phase
    aggregation, so hot keys are partially aggregated before the shuffle.
    """
    sort_keys = []
    for name, direction in preference.items():
        if direction not in ("least", "greatest"):
            raise ValueError(
                f"{name} must prefer 'least' or 'greatest', not {direction!r}"
            )
        value = col(name)
        sort_key = (
            value
            if direction == "least"
            else _reverse_sort_key(value, df.schema[name].dataType)
        )
        sort_keys += [value.isNull(), sort_key]
    value_cols = [name for name in df.columns if name not in keys]
    remaining_cols = [name for name in value_cols if preference.get(name) != "least"]
    deduplicated = df.groupBy(*keys).agg(
        F.min(struct(*sort_keys, *remaining_cols)).alias("_best"), *aggregates
    )
    output_cols = [
        f"_best.{name}" if name in value_cols else name for name in df.columns
    ]
    return deduplicated.select(*output_cols, *deduplicated.columns[len(keys) + 1 :])


def _reverse_sort_key(value: Column, data_type: DataType) -> Column:
    """Return an expression that reverses the sort order of ``value``."""
    if isinstance(data_type, IntegralType):
        return bitwise_not(value)
    if isinstance(data_type, FractionalType):
        return -value
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return timestamp_ntz_literal(date.min) - value.cast("timestamp_ntz")
    raise ValueError(
        f"only numbers, dates and times can prefer 'greatest', not {data_type}"
    )
