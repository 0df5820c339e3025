"""Parquet compression and row group settings, and partition sizing for write tasks."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tripmill.operators.sizing import estimate_input_bytes
from tripmill.session import session_settings

# Kept small because trip data expands to 10-25x its on-disk size during a sort.
SPLIT_BYTES = 24 * 1024 * 1024

# Trip data expands to about 3x its on-disk size in a shuffle.
_SHUFFLE_EXPANSION_FACTOR = 3

_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_config_restore_stacks: dict[SparkSession, ExitStack] = {}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd Parquet writer with row groups small enough for ``short_scans``."""
    return df.write.format("parquet").options(
        **{"compression": "zstd", "parquet.block.size": SPLIT_BYTES}
    )


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Limit each task's input split to ``SPLIT_BYTES``, or one row group, inside a ``with`` block.

    A task that writes to multiple partitions sorts its entire input first, so the split size
    determines its memory use. Coalesced shuffle partitions get the same limit. Contexts may overlap
    across threads; the original session settings are restored when the last one exits.
    """
    with _lock:
        if not _active_context_counts[spark]:
            _config_restore_stacks[spark] = ExitStack()
            _config_restore_stacks[spark].enter_context(
                session_settings(spark, _small_split_settings(spark))
            )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _config_restore_stacks.pop(spark).close()


def sized_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Size shuffle partitions for ``df``'s input at about ``SPLIT_BYTES`` inside a ``with`` block.

    With a fixed partition count, the data per task would grow with the table until it spills.
    """
    current_partitions = (
        df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    target_partitions = (
        estimate_input_bytes(df) * _SHUFFLE_EXPANSION_FACTOR // SPLIT_BYTES
    )
    overrides = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            target_partitions
        )
    }
    return session_settings(
        df.sparkSession, overrides if target_partitions > current_partitions else {}
    )


def _small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap the split size and advisory partition size at ``SPLIT_BYTES``.

    The file open cost is scaled down proportionally so that small files don't create extra tasks.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = min(sql_conf.filesMaxPartitionBytes(), SPLIT_BYTES)
    open_cost = (
        sql_conf.filesOpenCostInBytes()
        * split_bytes
        // sql_conf.filesMaxPartitionBytes()
    )
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return {
        advisory_key: str(
            min(java_utils.byteStringAsBytes(spark.conf.get(advisory_key)), SPLIT_BYTES)
        ),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(open_cost),
    }
