"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tripmill.operators.sizing import broadcast_if_small
from tripmill.sinks.scratch import materialize

_BLOCK_BITS = 10


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_columns: Sequence[str],
    size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size_fn(N)`` of each stratum's ``N`` rows, uniformly without replacement.

    Adds the columns ``stratum_size`` and ``sample_size``. The rows with the smallest hashes of
    ``id_columns``, which must form a unique key, are selected, so a given seed always yields the
    same sample. To avoid sorting whole strata, rows are counted per block of hash values, and only
    the few blocks containing the smallest hashes are shuffled.
    """
    row_hash = xxhash64(lit(seed), *id_columns)
    helper_columns = {
        "_stratum": struct(*strata),
        "_draw": row_hash,
        "_block": shiftright(row_hash, 64 - _BLOCK_BITS),
    }
    hashed_df = df.withColumns(helper_columns)

    stratum_window = Window.partitionBy("_stratum")
    preceding_count = F.sum("count").over(stratum_window.orderBy("_block")) - col(
        "count"
    )
    quotas = materialize(
        hashed_df.groupBy("_stratum", "_block")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("sample_size", least(size_fn(col("stratum_size")), "stratum_size"))
        .withColumn("_quota", col("sample_size") - preceding_count)
        .filter("_quota > 0")
        .drop("count")
    )
    block_window = Window.partitionBy("_stratum", "_block").orderBy(
        "_draw", *id_columns
    )
    return (
        hashed_df.join(broadcast_if_small(quotas), ["_stratum", "_block"])
        .withColumn("_place", row_number().over(block_window))
        .filter("_place <= _quota")
        .select(*df.columns, "stratum_size", "sample_size")
    )
