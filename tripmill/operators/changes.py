"""Compute and apply row-level changes between two versions of a table, matched by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tripmill.functions.columns import all_of
from tripmill.operators.sizing import broadcast_if_small


def find_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    bookkeeping: Sequence[str] = (),
) -> DataFrame:
    """Return the changed rows, with an ``action`` of ``insert``, ``update`` or ``delete``.

    ``keys`` must be unique and non-null on both sides; other columns use null-safe equality.
    Rows that differ only in ``bookkeeping`` (metadata) columns get the action ``touch``. Deletes
    contain the old values; all other actions contain the new ones.
    """
    value_cols = [name for name in before.columns if name not in keys]
    old, new = col("_old"), col("_new")
    same_content = all_of(
        old[n].eqNullSafe(new[n]) for n in value_cols if n not in bookkeeping
    )
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(same_content, "touch")
        .otherwise("update")
    )
    return (
        before.select(*keys, struct(*value_cols).alias("_old"))
        .join(
            after.select(*keys, struct(*value_cols).alias("_new")), list(keys), "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(*keys, coalesce(new, old).alias("_row"), action.alias("action"))
        .select(
            *(name if name in keys else f"_row.{name}" for name in before.columns),
            "action",
        )
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with the ``changes`` from ``find_changes`` applied. This is idempotent."""
    changed_keys = broadcast_if_small(changes.select(*keys))
    unchanged_rows = target.join(changed_keys, list(keys), "left_anti").select(
        *target.columns
    )
    return unchanged_rows.unionByName(
        changes.filter("action != 'delete'").drop("action")
    )
