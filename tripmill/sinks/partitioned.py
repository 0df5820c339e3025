"""Parquet tables that are updated incrementally by overwriting partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tripmill.operators.rows import conform_to_schema, empty_dataframe
from tripmill.sinks.layout import parquet_writer, short_scans
from tripmill.sources import files

Partition = tuple

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``df`` to the driver.

    Intended for low-cardinality columns such as service and month.
    """
    return {tuple(row) for row in df.select(*columns).distinct().collect()}


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that most partitions get one file and skewed ones span multiple tasks."""
    return df.hint("rebalance", *partition_by)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by service labels, dates or batch IDs.

    Every write overwrites whole partitions, so writes are idempotent. Existing files are only
    replaced after all tasks succeed, so a write can read from the table itself and tolerates
    executor loss.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or selected partitions, which may be given as key prefixes.

        Only the selected partitions' folders are listed. A table that was never written is empty.
        """
        requested = [()] if partitions is None else partitions
        folders = sorted(map(self.folder_of, self.existing(requested)))
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def existing(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the subset of ``partitions`` whose folders exist."""
        root = files.qualify_path(self.spark, self.path)
        existing_folders = {
            self.path + folder.removeprefix(root)
            for depth in set(map(len, partitions))
            for folder in files.glob(self.spark, root + "/*=*" * depth)
        }
        return {
            partition
            for partition in partitions
            if self.folder_of(partition) in existing_folders
        }

    def write(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the partitions present in ``df``.

        Rows are shuffled by the partition columns first, unless they are already ``clustered``. In
        that case, each task writes a file to every partition it has rows for.
        """
        output_df = conform_to_schema(df, self.schema)
        if not clustered:
            output_df = repartition_for_write(output_df, self.partition_by)
        with short_scans(output_df.sparkSession) if clustered else nullcontext():
            parquet_writer(output_df).save(
                self.path,
                mode="overwrite",
                partitionBy=list(self.partition_by),
                partitionOverwriteMode="dynamic",
            )

    def replace(
        self, partitions: Collection[Partition], df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that receive no rows."""
        folders = map(self.folder_of, self.existing(partitions))
        previous_part_files = {
            folder: files.first_part_file(self.spark, folder) for folder in folders
        }
        self.write(df, clustered)
        for folder, part_file in previous_part_files.items():
            if part_file and files.exists(self.spark, f"{folder}/{part_file}"):
                empty_df = empty_dataframe(self.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.parquet(folder, mode="overwrite")

    def folder_of(self, partition: Partition) -> str:
        """Return the folder for a full partition key or a key prefix."""
        segments = [
            f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
            for name, value in zip(self.partition_by, partition)
        ]
        return "/".join([self.path, *segments])


class BatchLedger(PartitionedTable):
    """A table partitioned by ``batch_id``, so that a replayed batch overwrites its own rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        batch_schema = StructType([*schema, StructField("batch_id", LongType())])
        super().__init__(spark, path, batch_schema, (*partition_by, "batch_id"))

    def record(self, df: DataFrame, batch_id: int, clustered: bool = False) -> None:
        """Write ``df`` under the given ``batch_id``."""
        self.write(df.withColumn("batch_id", lit(batch_id)), clustered)

    def batches(self) -> dict[int, set[Partition]]:
        """Map each batch ID to its partitions, with values parsed as strings from folder names."""
        depth = len(self.partition_by)
        partitions_by_batch = defaultdict(set)
        for folder in files.glob(self.spark, self.path + "/*=*" * depth):
            *values, batch_id = (
                segment.partition("=")[2] for segment in folder.split("/")[-depth:]
            )
            partitions_by_batch[int(batch_id)].add(
                tuple(None if v == _NULL_PARTITION_VALUE else v for v in values)
            )
        return dict(partitions_by_batch)
