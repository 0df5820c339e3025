"""DataFrame size estimation and size-based broadcast hints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SMALL_TABLE_BYTES = 10 * 1024 * 1024

# Spark's default estimate for a source of unknown size is in the exabytes.
_UNKNOWN_BYTES = 2**50


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` in bytes, excluding sources of unknown size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_small(df: DataFrame, limit_bytes: int = SMALL_TABLE_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is within the limit, or ``False`` if unknown."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit_bytes
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = SMALL_TABLE_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit.

    Otherwise it is returned unchanged and uses a shuffle join, where adaptive query execution
    handles skewed keys.
    """
    return broadcast(df) if is_small(df, limit_bytes) else df
