"""Test helpers that record the output paths and query plans of a job's writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter

from tests.builders import get_executed_plan


class WriteRecorder(list):
    """A list of ``(path, executed plan)`` pairs, one per write."""

    def plans(self, folder: str = "") -> list[str]:
        return [plan for path, plan in self if folder in path]


@contextmanager
def watched_writes() -> Iterator[WriteRecorder]:
    writes = WriteRecorder()

    def patch_writer(method_name: str):
        original_write = getattr(DataFrameWriter, method_name)

        def record_and_write(writer, path, *args, **kwargs):
            writes.append((path, get_executed_plan(writer._df)))
            original_write(writer, path, *args, **kwargs)

        return mock.patch.object(DataFrameWriter, method_name, record_and_write)

    with patch_writer("save"), patch_writer("parquet"):
        yield writes
