"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_multipart_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory with multiple data files, none of them nested."""

    def count_matches(pattern: str) -> int:
        file_system, hadoop_path = _resolve_filesystem(spark, f"{path}/{pattern}")
        return len(file_system.globStatus(hadoop_path) or ())

    return count_matches("[!_.]*") > 1 and count_matches("[!_.]*/*") == 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories matching ``pattern``."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Map each file Spark would read at or under ``path`` to its size and modification time."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_stats = {}
    for status in file_system.listStatus(hadoop_path):
        child_path = status.getPath().toString()
        if child_path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            file_stats |= list_data_files(spark, child_path)
        else:
            file_stats[child_path] = status.getLen(), status.getModificationTime()
    return file_stats


def parquet_layout(spark: SparkSession, path: str) -> str:
    """Return the schema from a Parquet file's footer as a string."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _resolve_filesystem(spark, path)[1]
    )
    return footer.getFileMetaData().getSchema().toString()


def first_part_file(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the first part file in ``folder``, or ``None`` if there are none.

    Spark generates new file names on every write, so this can be used to detect a rewrite.
    """
    file_system, pattern = _resolve_filesystem(spark, f"{folder}/part-*")
    part_files = file_system.globStatus(pattern)
    return part_files[0].getPath().getName() if part_files else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.createNewFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The path must not already exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, source = _resolve_filesystem(spark, path)
    _, target = _resolve_filesystem(spark, new_path)
    if file_system.exists(target):
        raise FileExistsError(new_path)
    if not file_system.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")
