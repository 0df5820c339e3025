"""Shared helpers for reading documents, building column expressions and batch-processing texts."""

from __future__ import annotations

import io
import os
import string
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    translate,
)

from tripmill.llm.arrays import slice_by_size
from tripmill.operators.dedup import deduplicate_by_order
from tripmill.operators.sizing import broadcast_if_small
from tripmill.sinks.scratch import materialize, new_scratch_path
from tripmill.sources.files import qualify_path, write_bytes

# Words are delimited by ASCII whitespace; terms by any ASCII character other than a-z and 0-9.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BATCH_BYTES = 2 * 1024 * 1024
_ROW_BYTES = 1024

_shipped_app_ids: set[str] = set()


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents for operators that require a unique ``doc_id``.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts first is kept, with
    nulls last and the other columns as tie-breakers. The ids are checked first, so texts are only
    shuffled if there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = struct("*")
    keyed = docs.select(
        "doc_id", "text", to_json(row).alias("others"), row.alias("row")
    )
    return deduplicate_by_order(keyed, ["doc_id"], ["text", "others"]).select("row.*")


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded`` on ``doc_id``, preserving all columns.

    The ids are materialized separately to get an accurate size estimate. Texts are only shuffled if
    there are too many ids to broadcast.
    """
    ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression used inside a lambda would otherwise be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def extract_terms(text: Column | str) -> Column:
    """Extract the terms of a text, lowercasing ASCII letters only."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(TERM_PATTERN), 0)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches that each hold about ``batch_bytes`` of ``text``.

    Task memory then depends on the batch size and the longest text, not on the partition size.
    """
    ship_library(docs.sparkSession)
    return docs.mapInArrow(
        lambda batches: map(func, split_batches(batches, batch_bytes)), schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``batch_bytes`` of ``text``."""
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), _ROW_BYTES)
        for rows in slice_by_size(sizes, batch_bytes):
            yield batch[rows]


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_path(spark, package.name)}.zip")
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)
