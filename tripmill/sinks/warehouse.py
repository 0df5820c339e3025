"""Named tables and views in one catalog database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.functions.macros import quote_literal
from tripmill.sinks.layout import parquet_writer, short_scans
from tripmill.sinks.partitioned import (
    Partition,
    PartitionedTable,
    repartition_for_write,
)
from tripmill.sinks.scratch import new_scratch_path
from tripmill.sinks.versions import TableVersion, read_current_version, commit_version
from tripmill.sources import files

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

ReadTable = Callable[[str], DataFrame]


class Warehouse:
    """A Spark catalog database whose tables are Parquet folders under ``root``.

    Without a metastore the catalog is session-scoped, so tables that a previous session stored
    under ``root`` are re-registered on initialization. Views must be published again.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "trips") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = _validate_identifier(database)
        self._session_views: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_literal(self.root)}"
        )
        for versions_folder in files.glob(spark, f"{self.root}/*/_versions"):
            name = versions_folder.split("/")[-2]
            if not self.exists(name) and (version := self._version(name)):
                self._register(name, version)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"trips_{uuid.uuid4().hex}"
        )

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this warehouse."""
        separator = "_" if name in self._session_views else "."
        return f"{self.database}{separator}{_validate_identifier(name)}"

    def folder_of(self, name: str) -> str:
        """Return the storage folder of the table ``name``."""
        return f"{self.root}/{_validate_identifier(name)}"

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualified(name))

    def with_hidden_columns(self, name: str) -> DataFrame:
        """Read the backing table of a table with ``hidden`` columns, to allow partition pruning."""
        return self.table(_backing_table_name(name))

    def inputs_of(self, name: str) -> dict:
        """Return the ``inputs`` of the table's current version, or ``{}`` if it was never stored."""
        version = self._version(name)
        return version.inputs if version else {}

    def store(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        hidden: Sequence[str] = (),
        description: str = "",
        inputs: Mapping | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Create or replace a table from ``df`` and return the stored table.

        The previous version stays readable until the new one is complete, and remains current if
        the write fails. If partition columns are ``hidden``, ``name`` is a view of the other
        columns, backed by the table ``<name>_stored``. Column ``comment`` metadata is preserved.
        If the rows are already ``clustered``, they aren't shuffled: each task writes its own files.
        """
        previous = self._version(name)
        version = TableVersion(
            number=previous.number + 1 if previous else 1,
            slot="b" if previous and previous.slot == "a" else "a",
            schema=df.schema.toNullable().jsonValue(),
            partition_by=list(partition_by),
            hidden=list(hidden),
            description=description,
            inputs=dict(inputs or {}),
        )
        output_df = (
            repartition_for_write(df, partition_by)
            if partition_by and not clustered
            else df
        )
        with short_scans(self.spark) if clustered else nullcontext():
            self.write_files(
                output_df, f"{self.folder_of(name)}/{version.slot}", partition_by
            )
        return self._switch(name, version)

    def write_files(
        self, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> None:
        """Write a table's next version to its inactive folder."""
        writer = parquet_writer(df).option("partitionOverwriteMode", "static")
        writer.save(folder, mode="overwrite", partitionBy=list(partition_by) or None)

    def replace_partitions(
        self,
        df: DataFrame,
        name: str,
        partitions: Collection[Partition],
        inputs: Mapping,
    ) -> DataFrame:
        """Overwrite ``partitions`` of a stored table with ``df``, leaving the others unchanged."""
        version = self._version(name)
        schema = StructType.fromJson(version.schema)
        folder = f"{self.folder_of(name)}/{version.slot}"
        PartitionedTable(self.spark, folder, schema, version.partition_by).replace(
            partitions, df
        )
        return self._switch(
            name, replace(version, number=version.number + 1, inputs=dict(inputs))
        )

    def publish_view(
        self,
        query: str,
        name: str,
        description: str = "",
        comments: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or replace a SQL view. Each read evaluates the query against current source data.

        ``comments``, if given, must cover every column in order.
        """
        column_list = ", ".join(
            f"`{c}` COMMENT {quote_literal(comment)}"
            for c, comment in (comments or {}).items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {column_list and f'({column_list})'} "
            f"COMMENT {quote_literal(description)} AS {query}"
        )
        return self.table(name)

    def publish_frame(self, df: DataFrame, name: str) -> DataFrame:
        """Register ``df`` as a session-scoped temporary view, without storing it."""
        self._session_views.add(name)
        df.createOrReplaceTempView(self.qualified(name))
        return self.table(name)

    def register_external(self, path: str, name: str, schema: StructType) -> DataFrame:
        """Register the Parquet files under ``path`` as an external table, without copying them."""
        self._forget(name)
        return self.spark.catalog.createTable(
            self.qualified(name),
            path=files.qualify_path(self.spark, path),
            source="parquet",
            schema=schema,
            recursiveFileLookup="true",
        )

    def _version(self, name: str) -> TableVersion | None:
        return read_current_version(self.spark, self.folder_of(name))

    def _switch(self, name: str, version: TableVersion) -> DataFrame:
        commit_version(self.spark, self.folder_of(name), version)
        self._register(name, version)
        return self.table(name)

    def _register(self, name: str, version: TableVersion) -> None:
        schema = StructType.fromJson(version.schema)
        table_name = _backing_table_name(name) if version.hidden else name
        for name_to_drop in dict.fromkeys([name, table_name]):
            self._forget(name_to_drop)
        partition_columns = ", ".join(version.partition_by)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table_name)} ({schema.toDDL()}) USING parquet "
            f"{partition_columns and f'PARTITIONED BY ({partition_columns})'} COMMENT {quote_literal(version.description)} "
            f"LOCATION {quote_literal(f'{self.folder_of(name)}/{version.slot}')}"
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(self.qualified(table_name))
        if version.hidden:
            visible_fields = [
                field for field in schema if field.name not in version.hidden
            ]
            comments = {
                field.name: field.metadata.get("comment", "")
                for field in visible_fields
            }
            query = f"SELECT {', '.join(comments)} FROM {self.qualified(table_name)}"
            self.publish_view(query, name, version.description, comments)

    def _forget(self, name: str) -> None:
        """Drop a table or view from the catalog. Reject managed tables to avoid deleting files."""
        self._session_views.discard(name)
        if not self.exists(name):
            return
        table_type = self.spark.catalog.getTable(self.qualified(name)).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{self.qualified(name)} exists and is not an external table"
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.qualified(name)}"
        )


def _backing_table_name(name: str) -> str:
    return f"{name}_stored"


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name
