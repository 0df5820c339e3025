"""Byte-level BPE encoding and decoding, with token ids matching the tokenizers library.

A few frequent words make up most of a corpus. Spark counts words across all texts, applies BPE
merges to the most frequent ones once, and compiles the results into a transducer that tasks use for
lookups. Only words missing from the transducer are merged on the fly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, length, log2

from tripmill.llm import arrays
from tripmill.llm.corpus import map_texts, ship_library, select_texts
from tripmill.llm.transducer import Transducer
from tripmill.llm.vocabulary import Vocabulary
from tripmill.sinks.scratch import new_scratch_path, scratch_tables
from tripmill.sources.files import qualify_path, write_bytes

LEXICON_WORDS = 200_000
LEXICON_WORD_BYTES = 48
_BATCH_BYTES = 4 * 1024 * 1024
_CLASSES_PER_DOUBLING = 8
_IDS_PER_BATCH = 500_000


class BpeCodec:
    """BPE encoder and decoder backed by the vocabulary in a tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        ship_library(spark)
        self._spark = spark
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary.from_file(tokenizer_file)
        )

    def compile_lexicon(self, docs: DataFrame, max_words: int = LEXICON_WORDS) -> str:
        """Write a lexicon of the most frequent words to shared storage and return its path.

        Words are bucketed by frequency, and as many whole buckets as fit in ``max_words`` are kept,
        which avoids sorting the vocabulary. Words longer than 48 bytes are excluded. The lexicon's
        contents affect only the speed of ``encode``, not the token ids.
        """
        vocabulary = self._vocabulary

        def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = vocabulary.value.split(batch["text"])
            return pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

        def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "ids", _apply_merges(vocabulary.value, batch["word"])
                )

        with scratch_tables(self._spark) as store:
            candidates = store(
                map_texts(
                    select_texts(docs), count_words, "word binary, n long", _BATCH_BYTES
                )
                .filter(length("word") <= LEXICON_WORD_BYTES)
                .groupBy("word")
                .agg(floor(log2(F.sum("n")) * _CLASSES_PER_DOUBLING).alias("frequency"))
                .filter("frequency > 0")
            )
            buckets = sorted(
                candidates.groupBy("frequency").count().collect(), reverse=True
            )
            within_limit = np.cumsum([n_words for _, n_words in buckets]) <= max_words
            top_words = (
                candidates.filter(
                    col("frequency").isin([b for b, _ in buckets[: within_limit.sum()]])
                )
                .select("word")
                .mapInArrow(encode_words, "word binary, ids array<int>")
                .toArrow()
            )
        lexicon = dict(zip(top_words["word"].to_pylist(), top_words["ids"].to_pylist()))
        path = qualify_path(
            self._spark, f"{new_scratch_path(self._spark, 'words')}.lexicon"
        )
        write_bytes(self._spark, path, Transducer.compile(lexicon).to_bytes())
        return path

    def encode(self, docs: DataFrame, lexicon_path: str | None = None) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for every row.

        A lexicon is compiled from ``docs`` if none is given. Special tokens are never added, but
        those that appear literally in a text map to their ids. Null and empty texts produce no ids,
        and long texts are not truncated. Rows with a null or duplicate ``doc_id`` are encoded
        normally, and empty input gives an empty result.
        """
        encode_texts = self._encoder(lexicon_path or self.compile_lexicon(docs))

        def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encode_texts(batch["text"])}
            )

        return map_texts(
            select_texts(docs),
            encode_batch,
            "doc_id long, ids array<int>",
            _BATCH_BYTES,
        )

    def round_trip(self, docs: DataFrame, lexicon_path: str | None = None) -> DataFrame:
        """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

        The token ids are serialized as little-endian int32 bytes.
        """
        encode_texts = self._encoder(lexicon_path or self.compile_lexicon(docs))
        vocabulary = self._vocabulary

        def round_trip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = encode_texts(batch["text"])
            columns = [
                batch["doc_id"],
                arrays.pack_int32_lists(ids),
                vocabulary.value.decode(ids),
            ]
            return pa.record_batch(columns, ["doc_id", "packed_ids", "decoded"])

        schema = "doc_id long, packed_ids binary, decoded string"
        return map_texts(select_texts(docs), round_trip_batch, schema, _BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null decodes to an empty string."""
        vocabulary = self._vocabulary

        def decode_batch(batch: pa.Array) -> pa.Array:
            slices = arrays.slice_by_size(
                batch.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            )
            return pa.concat_arrays(
                [vocabulary.value.decode(batch[rows]) for rows in slices]
            )

        return arrow_udf(decode_batch, "string")(ids)

    def _encoder(self, lexicon_path: str) -> Callable[[pa.Array], pa.Array]:
        """Distribute the lexicon to every node and return a text encoder for use in tasks."""
        self._spark.sparkContext.addFile(lexicon_path)
        vocabulary = self._vocabulary
        filename = PurePosixPath(lexicon_path).name

        def encode_texts(texts: pa.Array) -> pa.Array:
            words = vocabulary.value.split(texts)
            cached = Transducer.memory_map(SparkFiles.get(filename)).look_up(
                words.distinct
            )
            misses = np.flatnonzero(cached.is_null())
            computed = _apply_merges(vocabulary.value, words.distinct.take(misses))
            indices = np.arange(len(cached))
            indices[misses] = len(cached) + np.arange(len(misses))
            return arrays.expand_words(
                words, pa.concat_arrays([cached, computed]).take(indices)
            )

        return encode_texts


def _apply_merges(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    return pa.array(
        map(vocabulary.merge, arrays.to_python_list(words)), pa.list_(pa.int32())
    )
