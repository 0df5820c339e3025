"""Shingle sets and MinHash sketches, using one-permutation hashing with optimal densification."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tripmill.llm import arrays
from tripmill.llm.corpus import map_texts

# Odd multiplier for polynomial hashing, taken from Knuth's MMIX generator.
_BASE = np.uint64(6364136223846793005)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words, with ``bands`` bands of ``rows`` bins.

    Two sets with Jaccard similarity s share no band with probability (1 - s^rows)^bands. With the
    defaults that is 5 in a million at s = 0.75, and 5 in 100 million at s = 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 4

    def shingle_sets(self, texts_df: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and its distinct ``shingles`` as 64-bit hashes."""

        def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            shingles, offsets = self._shingles(batch["text"])
            doc_shingles = arrays.to_list_array(shingles.view(np.int64), offsets)
            return pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": doc_shingles}
            )

        return map_texts(texts_df, shingle_batch, "doc_id long, shingles array<long>")

    def sketches(self, texts_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, a 128-bit set ``fingerprint`` and LSH ``buckets``."""

        def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            shingles, offsets = self._shingles(batch["text"])
            doc_shingles = np.split(shingles, offsets[1:-1])
            buckets = self._buckets(self._signatures(shingles, offsets))
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in doc_shingles
                    ],
                    "buckets": arrays.to_list_array(
                        buckets, np.arange(len(offsets)) * self.bands
                    ),
                }
            )

        schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
        return map_texts(texts_df, sketch_batch, schema)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        word_hashes, offsets = arrays.hash_words(
            texts, arrays.LOWERCASE_WHITESPACE_TRANSLATION
        )
        lengths = np.diff(offsets)
        width = self.shingle_words
        # Zero-pad each text so that one shorter than the shingle width still yields one shingle.
        starts = arrays.lengths_to_offsets(lengths + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[arrays.ranges(starts[:-1], lengths)] = word_hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for step in range(width):
            hashes = hashes * _BASE + padded[step : step + len(hashes)]

        counts = np.maximum(lengths - width + 1, lengths > 0)
        shingles = arrays.mix64(hashes[arrays.ranges(starts[:-1], counts)])
        offsets = arrays.lengths_to_offsets(counts)
        for start, end in itertools.pairwise(offsets):
            shingles[start:end].sort()
        distinct_indices = arrays.run_starts(arrays.parent_indices(offsets), shingles)
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set, holding the minimum hash in each equal-width bin.

        Empty bins are densified by copying the first non-empty bin in a random probe sequence. Each
        bin has its own sequence, which is the same for all sets (Shrivastava, 2017).
        """
        n_bins = self.bands * self.rows
        set_indices = arrays.parent_indices(offsets)
        bins = _scale_hashes(shingles, n_bins)
        min_indices = arrays.run_starts(set_indices, bins)
        signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
        is_filled = np.zeros(signatures.shape, bool)
        signatures[set_indices[min_indices], bins[min_indices]] = shingles[min_indices]
        is_filled[set_indices[min_indices], bins[min_indices]] = True

        rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for attempt in itertools.count():
            if not len(rows):
                return signatures
            source_bins = _scale_hashes(
                arrays.mix64(attempt * n_bins + np.arange(n_bins)), n_bins
            )[empty_bins]
            signatures[rows, empty_bins] = signatures[rows, source_bins]
            still_empty = ~is_filled[rows, source_bins]
            rows = rows[still_empty]
            empty_bins = empty_bins[still_empty]

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        buckets = arrays.mix64(np.arange(self.bands))
        for row in range(self.rows):
            buckets = arrays.mix64(buckets + signatures[:, row :: self.rows])
        return buckets.view(np.int64).ravel()


def _scale_hashes(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Scale hashes to integers in ``[0, limit)``, preserving their order."""
    return ((hashes >> np.uint64(32)).astype(np.int64) * limit) >> 32
