"""2D partitioning that distributes bigrams and their per-word statistics across tasks.

Words are 64-bit hashes, hash-partitioned into slices. A (context, word) bigram is assigned to the
*cell* of a square grid whose row is the context's slice and whose column is the word's. This limits
skew: even the most frequent word's bigrams are spread over a whole row and column, and each cell
needs statistics for only two slices of the vocabulary.

Entries are packed into *blocks*: rows with a ``cell`` and one array per column, which are much
cheaper to shuffle than one row per entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
)

from tripmill.llm import arrays
from tripmill.llm.corpus import map_texts

# End-of-text token, also used as the context of a text's first word.
END = 0

CELL_BYTES = 8 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_BLOCK_ENTRIES = 256


@dataclass(frozen=True)
class Grid:
    """A grid of ``size`` by ``size`` cells."""

    size: int

    @classmethod
    def fitted_to(cls, docs: DataFrame, cell_bytes: int = CELL_BYTES) -> Grid:
        """Create a grid with one cell per ``cell_bytes`` of text. Size does not affect results."""
        n_bytes = docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        return cls(max(2, math.ceil(math.sqrt(n_bytes / cell_bytes))))

    def count_pairs(self, docs: DataFrame) -> DataFrame:
        """Return blocks of distinct (``context``, ``word``) bigrams with counts in ``customers``.

        Bigrams that occur once and ``repeated`` bigrams are packed into separate blocks.
        """

        def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens = pa.array(_tokenize(batch["text"])[0]).dictionary_encode()
            hashes = tokens.dictionary.to_numpy()
            codes = tokens.indices.to_numpy()
            pairs = np.sort((np.roll(codes, 1).astype(np.int64) << 32) | codes)
            starts = arrays.run_starts(pairs)
            context = hashes[pairs[starts] >> 32]
            word = hashes[pairs[starts] & 0xFFFFFFFF]
            counts = np.diff(starts, append=len(pairs))
            return self._parcelled(context, word, counts)

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, names = [], ["context", "word", "customers"]
            for batch in batches:
                entries = pa.table({name: batch[name].flatten() for name in names})
                pairs = pa.concat_tables([*totals, entries]).group_by(
                    names[:2], use_threads=False
                )
                totals = [pairs.aggregate([("customers", "sum")]).rename_columns(names)]
            context, word, counts = (column.to_numpy() for column in totals[0].columns)
            order = np.argsort(context)
            for is_repeated in (False, True):
                idx = order[(counts[order] > 1) == is_repeated]
                blocks = self._parcelled(context[idx], word[idx], counts[idx])
                yield blocks.append_column(
                    "repeated", pa.repeat(is_repeated, len(blocks))
                )

        schema = (
            "cell int, context array<long>, word array<long>, customers array<long>"
        )
        partial_counts = map_texts(docs, count_batch, schema, _BATCH_BYTES)
        return partial_counts.groupBy("cell").applyInArrow(
            merge_counts, f"{schema}, repeated boolean"
        )

    def route_tokens(
        self, docs: DataFrame, pass_index: int, n_passes: int
    ) -> DataFrame:
        """Return blocks of ``doc_id``, ``context`` and ``word`` for the cells in the given pass."""

        def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens, offsets = _tokenize(batch["text"])
            slices = (tokens % self.size).astype(np.int32)
            cells = np.roll(slices, 1) * self.size + slices
            idx = np.flatnonzero(cells % n_passes == pass_index)
            doc_id = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[idx]
            return pack_blocks(
                cells[idx], doc_id=doc_id, context=tokens[idx - 1], word=tokens[idx]
            )

        schema = "cell int, doc_id array<long>, context array<long>, word array<long>"
        return map_texts(docs, route_batch, schema, _BATCH_BYTES)

    def slices(self, vocabulary: DataFrame, n_words: int) -> DataFrame:
        """Pack about ``n_words`` rows of per-``token`` statistics into blocks by ``slice``."""
        n_blocks = n_words // (self.size * _BLOCK_ENTRIES) + 1
        block_id = pmod(shiftright("token", 24), lit(n_blocks))
        return (
            vocabulary.groupBy(
                pmod("token", lit(self.size)).cast("int").alias("slice"), block_id
            )
            .agg(collect_list(struct(*vocabulary.columns)).alias("entries"))
            .select("slice", *(f"entries.{name}" for name in vocabulary.columns))
        )

    def spread(self, slices: DataFrame) -> DataFrame:
        """Replicate each slice's blocks to every cell in its grid row and column."""
        slice_id = col("slice")
        all_slice_ids = sequence(lit(0), lit(self.size - 1))
        cells = array_union(
            transform(all_slice_ids, lambda other: slice_id * self.size + other),
            transform(all_slice_ids, lambda other: other * self.size + slice_id),
        )
        return slices.withColumn("cell", explode(cells)).drop("slice")

    def _parcelled(
        self, context: np.ndarray, word: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        cells = context % self.size * self.size + word % self.size
        return pack_blocks(cells, context=context, word=word, customers=counts)


def pack_blocks(cells: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries by cell and pack them into blocks."""
    order = np.argsort(
        cells.astype(np.min_scalar_type(cells.max(initial=0))), kind="stable"
    )
    starts = arrays.run_starts(cells[order], np.arange(len(order)) // _BLOCK_ENTRIES)
    offsets = np.append(starts, len(order))
    packed = {
        name: arrays.to_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"cell": cells[order[starts]].astype(np.int32), **packed})


def unpack_blocks(blocks: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named column of ``blocks`` into a NumPy array."""
    return [arrays.flatten_values(blocks[name])[0] for name in names]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed tokens, with ``END`` after each text, and the per-text offsets."""
    words, offsets = arrays.hash_words(texts, arrays.LOWERCASE_WHITESPACE_TRANSLATION)
    return np.insert(words.view(np.int64), offsets[1:], END), offsets + np.arange(
        len(offsets)
    )
