"""Column-level data quality rules. Each checks its columns in one pass and returns violations."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when, xxhash64
from pyspark.sql.types import StringType

from tripmill.functions.columns import any_of
from tripmill.operators.rows import drop_null_rows
from tripmill.operators.sizing import broadcast_if_small
from tripmill.sinks.scratch import materialize


def unique(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """The non-null values that occur more than once within ``by``, with their ``n_records``."""
    counts = (
        drop_null_rows(df, column)
        .groupBy(*by, column)
        .agg(count("*").alias("n_records"))
    )
    return counts.filter("n_records > 1")


def find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Pre-filter rows for ``unique``, keeping those whose ``column`` hash occurs more than once.

    For all other rows only the hash is shuffled, which is much smaller than a string ID. If the
    column is not a string, ``df`` is returned unchanged.
    """
    if df.select(column).schema[0].dataType != StringType():
        return df
    hashed = df.withColumn("_hash", xxhash64(column))
    duplicate_hashes = materialize(unique(hashed, "_hash").select("_hash"))
    return hashed.join(broadcast_if_small(duplicate_hashes), "_hash", "left_semi").drop(
        "_hash"
    )


def not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, naming the column in ``column_name``."""
    null_checks = {name: col(name).isNull() for name in columns}
    null_flags = {name: when(is_null, True) for name, is_null in null_checks.items()}
    return _unpivot_non_null(df.filter(any_of(null_checks.values())), null_flags).drop(
        "bad_value"
    )


def relationships(
    df: DataFrame, columns: Sequence[str], parent: DataFrame, parent_column: str
) -> DataFrame:
    """Check the referential integrity of ``columns`` against the parent's ``parent_column``.

    Each row is returned once per unmatched non-null value, with the column in ``column_name`` and
    the value in ``bad_value``.
    """
    parent_keys = broadcast_if_small(
        parent.select(col(parent_column).alias("bad_value"))
    )
    unpivoted = _unpivot_non_null(df, {name: col(name) for name in columns})
    return unpivoted.join(parent_keys, "bad_value", "left_anti").select(
        *unpivoted.columns
    )


def accepted_values(
    df: DataFrame, accepted: Mapping[str, Collection], by: Sequence[str] = ()
) -> DataFrame:
    """Count the non-null values not in each column's ``accepted`` values, per ``by`` group.

    The result has ``column_name``, ``bad_value`` (cast to string) and ``n_records``.
    """
    invalid_values = {
        name: when(~col(name).isin(list(values)), col(name).cast("string"))
        for name, values in accepted.items()
    }
    violations = _unpivot_non_null(df, invalid_values).groupBy(
        *by, "column_name", "bad_value"
    )
    return violations.agg(count("*").alias("n_records"))


def _unpivot_non_null(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Unpivot non-null ``values`` into ``column_name`` and ``bad_value``, keeping input columns."""
    entries = [
        struct(lit(name).alias("column_name"), value.alias("bad_value"))
        for name, value in values.items()
    ]
    return drop_null_rows(df.select("*", inline(array(*entries))), "bad_value")
