"""Store token ids as length-delimited binary records, with an offset index for random access.

A folder holds shard files and a Parquet ``index``. All numbers are little-endian. Record layout::

    uint64 length | uint32 masked CRC-32 of length | payload | uint32 masked CRC-32 of payload
    payload: int64 doc_id | uint8 bytes per id (2 or 4) | token ids

A checksum is masked by rotating it and adding a constant, because a CRC is weak on data with
embedded CRCs. Executors access the shards through Arrow's filesystem API.
"""

from __future__ import annotations

import itertools
import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from tripmill.llm import arrays
from tripmill.llm.corpus import (
    BATCH_BYTES,
    deduplicate_by_id,
    split_batches,
    ship_library,
    select_texts,
)
from tripmill.sinks.scratch import scratch_tables
from tripmill.sources import files

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<qB")
_MASK_DELTA = 0xA282EAD8
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64
_TEXTS_PER_CALL = 1024
_WORDS_PER_TEXT = 256
_WORD_SEPARATOR = b" \x01 "


class CorruptRecordError(OSError):
    """Raised when a record is truncated or doesn't match its checksums or the index."""


def encode_record(payload: bytes) -> bytes:
    """Frame ``payload`` with a length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def decode_record(record: bytes) -> bytes:
    """Validate a record's length and checksums, and return its payload."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if encode_record(payload) != record:
        raise CorruptRecordError("a record doesn't match its length or its checksums")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    word_by_word: bool = False,
) -> None:
    """Tokenize each document, append ``end_id``, and write the records to a new folder.

    Records are sorted by ascending ``doc_id`` within and across shards, with one shard per shuffle
    partition. The index stores each record's ``doc_id``, ``shard``, byte ``offset`` and ``size``,
    ``n_tokens``, and global token offset ``start``. It is written last and references only complete
    shards. ``word_by_word`` caches token ids per word, which is several times faster and gives the
    same ids for tokenizers that discard whitespace.

    Null and empty texts produce only ``end_id``, and long texts are not truncated. Null and
    duplicate ids are handled as in ``deduplicate_by_id``, so the sort order has no ties. Empty
    input gives an empty index.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds records")
    ship_library(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, BATCH_BYTES)
        if (first_batch := next(batches, None)) is not None:
            encoder = _encoder(tokenizer_json.value, end_id, word_by_word)
            shard = f"from-{first_batch['doc_id'][0].as_py() + 2**63:016x}.records"
            yield from _write_shard(
                folder, shard, itertools.chain([first_batch], batches), encoder
            )

    texts = select_texts(deduplicate_by_id(docs))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = (
        "doc_id long, shard string, offset long, size long, n_tokens long, start long"
    )
    with scratch_tables(spark) as materializer:
        entries = materializer(sorted_texts.mapInArrow(write_partition, schema))
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
        index = entries.join(
            shard_totals.select("shard", shard_start.alias("earlier")), "shard"
        )
        index = index.withColumn("start", col("earlier") + col("start"))
        index.select(*entries.columns).write.parquet(f"{folder}/index")


def _write_shard(
    folder: str, shard: str, batches: Iterable[pa.RecordBatch], encoder: _Encoder
) -> Iterator[pa.RecordBatch]:
    """Write a shard and yield its index entries.

    Each attempt writes its own temporary file and then renames it, so failed or retried tasks are
    harmless.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{shard}.{uuid.uuid4().hex}"
    n_bytes = n_tokens = 0
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for batch in batches:
            sequences = encoder.encode(batch["text"])
            records = [
                encode_record(_HEADER.pack(doc_id, encoder.width) + ids)
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), sequences)
            ]
            stream.write(b"".join(records))
            offsets = n_bytes + arrays.lengths_to_offsets(
                [len(record) for record in records]
            )
            starts = n_tokens + arrays.lengths_to_offsets(
                [len(ids) // encoder.width for ids in sequences]
            )
            n_bytes, n_tokens = offsets[-1], starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard, len(batch)),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                    "n_tokens": np.diff(starts),
                    "start": starts[:-1],
                }
            )
    file_system.move(temp_path, f"{path}/{shard}")


class _Encoder:
    """Encodes texts as packed token ids using the tokenizers library."""

    def __init__(self, tokenizer_json: str, end_id: int, word_by_word: bool) -> None:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.width = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16 else 4
        )
        self._end = self._pack([end_id])
        self._word_by_word = word_by_word
        self._known: dict[bytes, bytes] = {}
        self._divider = self._ids(_WORD_SEPARATOR)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's packed token ids with the end id appended."""
        sequences = (
            self._by_words(texts)
            if self._word_by_word
            else self._whole(texts.to_pylist())
        )
        return [ids + self._end for ids in sequences]

    def _whole(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield self._pack(encoding.ids)

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = arrays.split_words(texts, arrays.WHITESPACE_TRANSLATION)
        distinct = arrays.to_python_list(words.distinct)
        encoded = list(map(self._known.get, distinct))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._each_word([distinct[i] for i in cache_misses])
        ):
            encoded[i] = ids
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(distinct[i]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._known[distinct[i]] = ids
        data, offsets = arrays.flatten_bytes(
            pa.array(encoded, pa.binary()).take(words.codes)
        )
        return arrays.to_python_list(
            arrays.to_binary_array(data, offsets[words.offsets])
        )

    def _each_word(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's packed ids, joining words to amortize the library's per-text overhead.

        A separator marks the word boundaries in the output. If it has no unique token id within a
        batch, that batch's words are encoded individually.
        """
        for start in range(0, len(words), _WORDS_PER_TEXT):
            batch = words[start : start + _WORDS_PER_TEXT]
            yield from self._divided(batch) or self._whole(
                [word.decode() for word in batch]
            )

    def _divided(self, words: list[bytes]) -> list[bytes] | None:
        if len(self._divider) != 1:
            return None
        ids = self._ids(_WORD_SEPARATOR.join([*words, b""]))
        ends = (np.flatnonzero(ids == self._divider[0]) * self.width).tolist()
        data = ids.tobytes()
        if len(ends) != len(words):
            return None
        return [
            data[a + self.width : b]
            for a, b in itertools.pairwise([-self.width, *ends])
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        (ids,) = self._whole([text.decode()])
        return np.frombuffer(ids, f"<u{self.width}")

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int, word_by_word: bool) -> _Encoder:
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return _Encoder(tokenizer_json, end_id, word_by_word)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by ``write_token_records``."""
    return spark.read.parquet(f"{folder}/index")


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record by offset, validate it, and return its ``doc_id``, ``start`` and ``ids``.

    Rows are returned in file order, or in a random order determined by ``shuffle_seed``. Only the
    index is shuffled. ``ids`` is an array, or a binary column of little-endian 32-bit integers if
    ``packed`` is set. A corrupt record raises ``CorruptRecordError`` in the task that reads it.
    """
    ship_library(spark)
    folder = files.qualify_path(spark, folder)
    index = read_index(spark, folder)
    sort_keys = (
        ["start"] if shuffle_seed is None else [xxhash64("doc_id", lit(shuffle_seed))]
    )
    # Pin the partition count, because index rows are tiny compared with the records they point to.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                batch["size"].to_numpy(), BATCH_BYTES
            ):
                entries = batch[row_slice]
                ids = pa.array(
                    _fetch_records(folder, entries.to_pylist()), pa.list_(pa.int32())
                )
                ids = arrays.pack_int32_lists(ids) if packed else ids
                yield entries.select(["doc_id", "start"]).append_column("ids", ids)

    sorted_index = index.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys, "doc_id")
    ids_type = "binary" if packed else "array<int>"
    return sorted_index.mapInArrow(
        read_partition, f"doc_id long, start long, ids {ids_type}"
    )


def _fetch_records(folder: str, entries: Iterable[dict]) -> Iterator[np.ndarray]:
    file_system, path = _resolve_filesystem(folder)
    for shard, shard_entries in itertools.groupby(
        entries, lambda entry: entry["shard"]
    ):
        with file_system.open_input_file(f"{path}/{shard}") as file:
            for entry in shard_entries:
                payload = decode_record(file.read_at(entry["size"], entry["offset"]))
                doc_id, width = _HEADER.unpack_from(payload)
                if doc_id != entry["doc_id"]:
                    raise CorruptRecordError(
                        f"{shard} lacks document {entry['doc_id']}"
                    )
                yield np.frombuffer(payload, f"<u{width}", offset=_HEADER.size).astype(
                    np.int32
                )


@lru_cache
def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri({"file": rest, "s3a": f"s3:{rest}"}.get(scheme, folder))
