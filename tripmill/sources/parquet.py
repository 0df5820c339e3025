"""Parquet readers that apply a declared schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.operators.rows import conform_to_schema, empty_dataframe, union_all
from tripmill.session import run_concurrently
from tripmill.sources import files

# Schema inference triggers a Spark job, so cache the result per distinct footer schema.
_schema_cache: dict[str, StructType] = {}


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the files under ``path``, which must already store the declared types.

    Column names are matched case-insensitively, and missing columns are read as null.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_conformed(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read files with differing schemas into one DataFrame conformed to ``schema``.

    ``paths`` may be files, directories or globs. Each file is cast from its own stored schema.
    ``derived`` columns are added at scan time, so they can reference ``_metadata``.
    """
    scans = [
        scan.withColumns(dict(derived or {}))
        for scan in _build_scans_by_schema(spark, paths)
    ]
    return (
        union_all(conform_to_schema(scan, schema) for scan in scans)
        if scans
        else empty_dataframe(spark, schema)
    )


def read_with_stored_types(
    spark: SparkSession, path: str, declared_schema: StructType
) -> DataFrame:
    """Read all columns of a file or directory, preserving their stored types.

    Columns in ``declared_schema`` are cast to their declared types only if the part files have
    conflicting schemas.
    """
    scans = _build_scans_by_schema(spark, [path])
    if len(scans) == 1:
        return scans[0]
    fields = {field.name.lower(): field for scan in scans for field in scan.schema}
    schema = StructType(
        [*(fields | {field.name: field for field in declared_schema}).values()]
    )
    return (
        union_all(conform_to_schema(scan, schema) for scan in scans)
        if scans
        else empty_dataframe(spark, schema)
    )


def _build_scans_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Group files by stored schema and build one scan per group."""
    roots = [match for path in paths for match in files.glob(spark, path) or [path]]
    paths_by_reader = defaultdict(list)
    for readers in run_concurrently(
        spark, lambda root: _resolve_readers(spark, root), roots
    ):
        for path, reader in readers.items():
            paths_by_reader[reader].append(path)
    return [
        reader.scan(spark, reader_paths)
        for reader, reader_paths in paths_by_reader.items()
    ]


class _Reader(NamedTuple):
    """Read settings for a group of files. ``base`` is the base path for partition discovery."""

    schema: StructType
    base: str | None = None

    def scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        options = {"basePath": self.base} if self.base else {}
        return spark.read.schema(self.schema).options(**options).parquet(*paths)


def _resolve_readers(spark: SparkSession, root: str) -> dict[str, _Reader]:
    """Return a single reader for ``root`` if possible, otherwise one reader per file.

    Part file schemas are merged on the executors, regardless of the number of files. A multipart
    directory only falls back to per-file readers if a column has types that Spark can't merge, such
    as ``bigint`` and ``double``.
    """
    if files.is_multipart_folder(spark, root):
        try:
            return {root: _Reader(spark.read.parquet(root, mergeSchema=True).schema)}
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
    part_paths = list(files.list_data_files(spark, root))
    base_path = (
        root if any("=" in path.removeprefix(root) for path in part_paths) else None
    )
    schemas = run_concurrently(
        spark, lambda path: _get_stored_schema(spark, path), part_paths
    )
    return {
        path: _Reader(schema, base_path) for path, schema in zip(part_paths, schemas)
    }


def _get_stored_schema(spark: SparkSession, path: str) -> StructType:
    footer_schema = files.parquet_layout(spark, path)
    if footer_schema not in _schema_cache:
        _schema_cache[footer_schema] = spark.read.parquet(path).schema
    return _schema_cache[footer_schema]
