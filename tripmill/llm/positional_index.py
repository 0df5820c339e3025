"""A positional inverted index with phrase search.

The index is a table. Documents are partitioned into *segments* of a few megabytes, and each row
holds one term's posting list for one segment, so list size doesn't grow with the corpus, even for
frequent terms. Positions are relative to the segment and delta-encoded as ``gaps``. The empty term
is a sentinel whose row holds the end positions and ``doc_ids`` of the segment's documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, broadcast, col, inline, length

from tripmill.llm import arrays
from tripmill.llm.corpus import map_texts
from tripmill.operators.rows import union_all

SEGMENT_BYTES = 12 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024

_CANDIDATES_PER_BATCH = 1_000_000
_TERM_STRIDE = 2**33
_MATCH_COLUMNS = ("phrase_id", "doc_id", "start", "end")


def build_index(rows: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build an index with columns ``segment``, ``term``, ``gaps`` and ``doc_ids``.

    The input must have unique ids and non-null texts.
    """
    schema = "segment long, term binary, gaps array<int>, doc_ids array<long>"
    return map_texts(rows, _build_index_segment, schema, segment_bytes)


def _build_index_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = arrays.split_words(batch["text"], arrays.LOWERCASE_PUNCTUATION_TRANSLATION)
    postings = np.sort(
        words.codes.astype(np.int64) * _TERM_STRIDE + np.arange(len(words.codes))
    )
    positions = postings & (_TERM_STRIDE - 1)
    offsets = arrays.lengths_to_offsets(np.bincount(words.codes))
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    gaps = np.append(gaps, np.diff(words.offsets)).astype(np.int32)
    return pa.record_batch(
        {
            "segment": np.full(len(offsets), batch["doc_id"][0].as_py()),
            "term": pa.concat_arrays([words.distinct, pa.array([b""])]),
            "gaps": arrays.to_list_array(gaps, np.append(offsets, len(gaps))),
            "doc_ids": arrays.to_list_array(
                batch["doc_id"].to_numpy(),
                np.append(np.zeros_like(offsets), len(batch)),
            ),
        }
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed document."""
    documents = index.filter(length("term") == 0).select(
        inline(arrays_zip("doc_ids", "gaps"))
    )
    return documents.select("doc_ids", col("gaps").cast("long")).toDF(
        "doc_id", "n_words"
    )


def search_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find phrase matches, returning ``phrase_id``, ``doc_id`` and the word span ``[start, end)``.

    ``phrases`` has a long ``phrase_id`` and a non-empty array of ``terms``. A match contains the
    terms in order, with at most ``slop`` intervening words in total. Every exact occurrence is
    found. Phrases are broadcast in batches of about ``block_bytes``, and only the postings for a
    batch's terms are shuffled.
    """
    return union_all(
        _search_phrase_batch(index, batch, slop)
        for batch in _iter_phrase_batches(phrases, block_bytes)
    )


def _iter_phrase_batches(
    phrases: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"phrase_id": pa.int64(), "terms": pa.list_(pa.binary())})
    rows, n_bytes = [], 0
    for phrase in phrases.select("phrase_id", "terms").toLocalIterator():
        if n_bytes >= block_bytes:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
        rows.append(phrase.asDict())
        n_bytes += sum(len(term.encode()) + 8 for term in phrase.terms)
    yield pa.RecordBatch.from_pylist(rows, schema)


def _search_phrase_batch(
    index: DataFrame, batch: pa.RecordBatch, slop: int
) -> DataFrame:
    spark = index.sparkSession
    terms = batch["terms"].flatten().dictionary_encode()
    offsets = batch["terms"].offsets.to_numpy().astype(np.int64)
    words = arrays.EncodedWords(terms.dictionary, terms.indices.to_numpy(), offsets)
    broadcast_phrases = spark.sparkContext.broadcast(
        (batch["phrase_id"].to_numpy(), words)
    )

    def search_segment(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase_ids, phrases = broadcast_phrases.value
        for phrase_idx, *locations in _SegmentPostings(
            pa.Table.from_batches(rows)
        ).matches(phrases, slop):
            yield pa.record_batch(
                [phrase_ids[phrase_idx], *locations], list(_MATCH_COLUMNS)
            )

    query_terms = pa.table(
        {"term": pa.concat_arrays([terms.dictionary, pa.array([b""])])}
    )
    return (
        index.join(broadcast(spark.createDataFrame(query_terms)), "term", "left_semi")
        .groupBy("segment")
        .applyInArrow(
            search_segment, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        )
    )


class _SegmentPostings:
    """A subset of one segment's posting lists, packed into a sorted array of (term id, position)."""

    def __init__(self, rows: pa.Table) -> None:
        self.terms = rows["term"].combine_chunks().cast(pa.binary())
        gaps, self.offsets = arrays.flatten_values(rows["gaps"])
        term_ids = arrays.parent_indices(self.offsets)
        prefix_sums = arrays.lengths_to_offsets(gaps)
        self.positions = prefix_sums[1:] - prefix_sums[self.offsets[:-1]][term_ids]
        sentinel = len(self.offsets) * _TERM_STRIDE
        self.postings = np.concatenate(
            [[-sentinel], term_ids * _TERM_STRIDE + self.positions, [sentinel]]
        )
        empty_term_id = self.terms.index(b"").as_py()
        self.bounds = np.append(
            0,
            self.positions[
                self.offsets[empty_term_id] : self.offsets[empty_term_id + 1]
            ],
        )
        self.doc_ids, _ = arrays.flatten_values(rows["doc_ids"])

    def matches(
        self, phrases: arrays.EncodedWords, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as arrays of phrase index, document id, start and end."""
        term_lookup = pc.index_in(phrases.distinct, self.terms).fill_null(-1)
        term_ids = term_lookup.to_numpy().astype(np.int64)[phrases.codes]
        frequencies = np.where(term_ids < 0, 0, np.diff(self.offsets)[term_ids])
        by_frequency = np.lexsort((frequencies, arrays.parent_indices(phrases.offsets)))
        rarest = by_frequency[phrases.offsets[:-1]]
        counts = frequencies[rarest]
        for batch in arrays.slice_by_size(counts, _CANDIDATES_PER_BATCH):
            phrase_idx = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            anchor = self.positions[
                arrays.ranges(self.offsets[term_ids[rarest[batch]]], counts[batch])
            ]
            first = phrases.offsets[phrase_idx]
            last = phrases.offsets[phrase_idx + 1] - 1

            mask = self._intersect(term_ids, by_frequency, first, last, anchor, slop)
            phrase_idx = phrase_idx[mask]
            anchor = anchor[mask]
            first = first[mask]
            last = last[mask]
            start = self._walk(term_ids, rarest[phrase_idx], first, anchor, -1)
            end = self._walk(term_ids, rarest[phrase_idx], last, anchor, 1)

            doc_idx = np.searchsorted(self.bounds, anchor, "right") - 1
            within_doc = (start >= self.bounds[doc_idx]) & (
                end < self.bounds[doc_idx + 1]
            )
            is_match = within_doc & (end - start <= last - first + slop)
            doc_start = self.bounds[doc_idx]
            columns = (
                phrase_idx,
                self.doc_ids[doc_idx],
                start - doc_start,
                end + 1 - doc_start,
            )
            yield tuple(column[is_match] for column in columns)

    def _intersect(
        self, term_ids, by_frequency, first, last, anchor, slop: int
    ) -> np.ndarray:
        """Flag occurrences of the rarest term that have every other term within ``slop`` of its offset.

        Rarer terms are checked first, so few candidates remain when long posting lists are probed.
        """
        is_candidate = np.ones(len(anchor), bool)
        pending = np.arange(len(anchor))
        for rank in itertools.count(1):
            pending = pending[
                is_candidate[pending] & (first[pending] + rank <= last[pending])
            ]
            if not len(pending):
                return is_candidate
            word_idx = by_frequency[first[pending] + rank]
            offset = word_idx - by_frequency[first[pending]]
            min_position = anchor[pending] + offset - slop * (offset < 0)
            is_candidate[pending] = (
                self._next(term_ids[word_idx], min_position - 1, 1)
                <= min_position + slop
            )

    def _walk(self, term_ids, word_idx, target_idx, position, step: int) -> np.ndarray:
        """Locate a phrase's first or last word by greedily taking each term's nearest occurrence."""
        word_idx = word_idx.copy()
        position = position.copy()
        while len(pending := np.flatnonzero(word_idx != target_idx)):
            word_idx[pending] += step
            next_position = self._next(
                term_ids[word_idx[pending]], position[pending], step
            )
            position[pending] = next_position.clip(-1, self.bounds[-1])
        return position

    def _next(
        self, term_ids: np.ndarray, positions: np.ndarray, step: int
    ) -> np.ndarray:
        """Return each term's next position in direction ``step``, or an out-of-range value if none."""
        base_keys = term_ids * _TERM_STRIDE
        indices = np.searchsorted(self.postings, base_keys + positions + (step > 0))
        return self.postings[indices - (step < 0)] - base_keys
