"""Deduplicate passages longer than 50 words, regardless of line boundaries.

A word is removed if it falls in a 51-word window that also occurs earlier in the corpus. To limit
comparisons, each window is assigned an anchor (minimizer): its n-gram with the minimum rolling
hash. Long runs of consecutive windows share an anchor. Identical windows have identical anchors, so
a run with a unique anchor contains no duplicates. All other windows are compared by the 64-bit
hashes of their anchor and their words.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    regexp_count,
    size,
    when,
)

from tripmill.llm.arrays import (
    WHITESPACE_TRANSLATION,
    flatten_values,
    hash_words,
    to_python_list,
    parent_indices,
    ranges,
    run_starts,
)
from tripmill.llm.corpus import map_texts, deduplicate_by_id, select_texts
from tripmill.llm.line_chunks import (
    ChunkingConfig,
    mark_repeated_lines,
    with_cleaned_texts,
)
from tripmill.sinks.scratch import materialize, scratch_tables

WINDOW_WORDS = 51

_ANCHOR_WORDS = 16
_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Like ``remove_repeated_chunks``, but also remove duplicates of over 50 words within lines.

    Both kinds of duplicate are detected in the original texts. Words must match exactly, but the
    whitespace between them may differ. A line that loses all its words is listed in
    ``removed_lines``, and ``n_cut_words`` counts the words removed from the remaining lines.
    """
    docs = deduplicate_by_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"), "text"
    )
    return _clean_texts(
        mark_repeated_lines(docs, config), _find_new_windows(select_texts(docs))
    )


def deduplicate_passages(docs: DataFrame) -> DataFrame:
    """Remove duplicate passages longer than 50 words and drop the documents this leaves blank.

    Shorter whole-line duplicates are kept. Columns are handled as in ``deduplicate_chunks``.
    """
    docs = deduplicate_by_id(docs)
    marked_df = docs.select(
        "doc_id", "text", array().cast("array<int>").alias("removed_lines")
    )
    cleaned_df = _clean_texts(marked_df, _find_new_windows(select_texts(docs)))
    is_changed = (size("removed_lines") > 0) | (col("n_cut_words") > 0)
    return with_cleaned_texts(docs, cleaned_df.hint("merge"), is_changed)


def _find_new_windows(texts_df: DataFrame) -> DataFrame:
    """Return the starting word offsets of each document's ``unique_runs`` and ``first_windows``.

    Map-side aggregation keeps frequent anchors and windows from causing skew. Each step is
    materialized to free its shuffle files. The offset arrays are far larger in memory than on disk,
    so merge hints prevent them from being broadcast.
    """
    with scratch_tables(texts_df.sparkSession) as store:
        unique_runs_df = store(
            map_texts(texts_df, _extract_runs, "doc_id long, start int, anchor long")
            .groupBy("anchor")
            .agg(
                expr("count(*) n"), expr("min(doc_id) doc_id"), expr("min(start) start")
            )
            .filter("n = 1")
            .groupBy("doc_id")
            .agg(collect_list("start").alias("unique_runs"))
        ).hint("merge")
        texts_df = texts_df.join(unique_runs_df, "doc_id", "left")
        first_windows_df = (
            map_texts(
                texts_df,
                _find_candidate_windows,
                "doc_id long, start int, anchor long, words long",
            )
            .groupBy("anchor", "words")
            .agg(
                F.min("doc_id").alias("doc_id"),
                min_by("start", "doc_id").alias("start"),
            )
            .groupBy("doc_id")
            .agg(collect_list("start").alias("first_windows"))
        )
        return materialize(
            first_windows_df.join(unique_runs_df, "doc_id", "full")
        ).hint("merge")


def _clean_texts(marked_df: DataFrame, new_windows_df: DataFrame) -> DataFrame:
    """Strip the ``removed_lines`` and all duplicate windows from each text."""
    n_lines = coalesce(regexp_count("text", lit("\n")) + 1, lit(0)).cast("long")
    texts_df = select_texts(marked_df, n_lines.alias("n_lines"), "removed_lines")
    schema = "doc_id long, text binary, n_lines long, removed_lines array<int>, n_cut_words long"
    cleaned_df = map_texts(
        texts_df.join(new_windows_df, "doc_id", "left"), _strip_batch_repeats, schema
    )
    return cleaned_df.withColumn(
        "text", when(col("n_lines") > 0, col("text").cast("string"))
    )


class _Windows:
    """Sliding windows over a batch's texts. ``places`` holds their batch-wide word offsets."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.hashes, self.offsets = hash_words(batch["text"], WHITESPACE_TRANSLATION)
        window_counts = np.maximum(np.diff(self.offsets) - WINDOW_WORDS + 1, 0)
        self.places = ranges(self.offsets[:-1], window_counts)
        ngram_hashes = _rolling_hashes(self.hashes, _ANCHOR_WORDS)
        anchor_positions = _sliding_argmin(
            ngram_hashes, WINDOW_WORDS - _ANCHOR_WORDS + 1
        )[self.places]
        self.anchors = ngram_hashes[anchor_positions]
        self.runs = run_starts(anchor_positions)

    def listed_in(self, column: str) -> np.ndarray:
        """Return a mask of the windows whose start offset is in their document's ``column``."""
        starts, offsets = flatten_values(self.batch[column])
        is_listed = np.zeros(len(self.hashes), bool)
        is_listed[self.offsets[parent_indices(offsets)] + starts] = True
        return is_listed[self.places]

    def may_repeat(self) -> np.ndarray:
        """Return a mask of the windows whose anchor also occurs in another run."""
        run_lengths = np.diff(self.runs, append=len(self.places))
        return np.repeat(~self.listed_in("unique_runs")[self.runs], run_lengths)

    def columns(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``doc_id``, ``start`` and ``anchor`` for the windows at ``indices``."""
        row_indices = np.searchsorted(self.offsets, self.places[indices], "right") - 1
        return {
            "doc_id": self.batch["doc_id"].to_numpy()[row_indices],
            "start": (self.places[indices] - self.offsets[row_indices]).astype(
                np.int32
            ),
            "anchor": self.anchors[indices],
        }


def _extract_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    windows = _Windows(batch)
    return pa.record_batch(windows.columns(windows.runs))


def _find_candidate_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the first occurrence in the batch of each potentially duplicated window."""
    windows = _Windows(batch)
    indices = np.flatnonzero(windows.may_repeat())
    candidates = windows.columns(indices)
    candidates["words"] = _rolling_hashes(windows.hashes, WINDOW_WORDS)[
        windows.places[indices]
    ]
    order = np.lexsort(
        (candidates["doc_id"], candidates["words"], candidates["anchor"])
    )
    first_indices = order[
        run_starts(candidates["anchor"][order], candidates["words"][order])
    ]
    return pa.record_batch(candidates).take(first_indices)


def _strip_batch_repeats(batch: pa.RecordBatch) -> pa.RecordBatch:
    windows = _Windows(batch)
    duplicate_starts = windows.places[
        windows.may_repeat() & ~windows.listed_in("first_windows")
    ]
    coverage_deltas = np.zeros(len(windows.hashes) + 1, np.int8)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + WINDOW_WORDS] -= 1
    keep_masks = np.split(np.cumsum(coverage_deltas[:-1]) == 0, windows.offsets[1:-1])
    texts = to_python_list(batch["text"].cast(pa.large_binary()))
    cleaned_texts, removed_lines, n_cut_words = zip(
        *map(_strip_repeats, texts, keep_masks, batch["removed_lines"].to_pylist())
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(cleaned_texts, pa.binary()),
            "n_lines": batch["n_lines"],
            "removed_lines": pa.array(removed_lines, pa.list_(pa.int32())),
            "n_cut_words": pa.array(n_cut_words, pa.int64()),
        }
    )


def _strip_repeats(
    text: bytes, keep_mask: np.ndarray, removed_lines: list[int]
) -> tuple[bytes, list[int], int]:
    """Return the cleaned text, all removed line numbers and the word count cut from other lines."""
    if not removed_lines and keep_mask.all():
        return text, [], 0
    mask_bytes = keep_mask.tobytes()
    removed_line_nums = set(removed_lines)
    output_lines = []
    n_cut_words = 0
    offset = 0
    for line_num, line in enumerate(text.split(b"\n")):
        line_mask = mask_bytes[offset : offset + len(line.split())]
        offset += len(line_mask)
        if line_num in removed_line_nums or (line_mask and not any(line_mask)):
            removed_line_nums.add(line_num)
        elif all(line_mask):
            output_lines.append(line)
        else:
            indent, _, trailing_whitespace = line.partition(line.strip())
            remaining_text = b"".join(
                compress(_WORD_AND_SPACE.findall(line), line_mask)
            )
            output_lines.append(indent + remaining_text.rstrip() + trailing_whitespace)
            n_cut_words += line_mask.count(0)
    return b"\n".join(output_lines), sorted(removed_line_nums), n_cut_words


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` hashes using prefix-sum differences."""
    n_windows = max(len(hashes) - width + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(n_windows, pow(_BASE, -1, 2**64), np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return ((prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers).view(
        np.int64
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    keys = (hashes.view(np.uint64) & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & _LOW_32_BITS_MASK).view(np.int64)
