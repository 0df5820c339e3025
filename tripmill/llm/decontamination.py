"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tripmill.llm.corpus import (
    let,
    deduplicate_by_id,
    extract_terms,
    select_texts,
    exclude_ids,
)
from tripmill.llm.positional_index import build_index, document_lengths, search_phrases
from tripmill.sinks.scratch import materialize, scratch_tables

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Search all documents for sliding windows of each benchmark item (``item_id`` and ``text``).

    A window is ``window_words`` consecutive terms of an item, or the whole item if it is shorter.
    The result has one row per document:

    - ``doc_id`` and ``n_words``;
    - ``matches``: ``start`` and ``end`` (0-based word positions, end exclusive), ``item_id`` as a
      string, and ``exact``, which is false if up to ``slop`` other words interrupt the window;
    - ``n_hit``, the number of words covered by exact matches, and ``items``, their sorted item ids;
    - ``contaminated``, true if there is any exact match.

    Null and empty texts in either input have no words, and long texts are not truncated. A window
    shared by several items matches once per item. Duplicate items count once, and an item with a
    null id counts towards ``n_hit`` but is omitted from ``items``. Null and duplicate document ids
    are handled as in ``deduplicate_by_id``. Empty ``docs`` gives an empty result, and an empty
    benchmark matches nothing.
    """
    return _compute_contamination(
        select_texts(deduplicate_by_id(docs)), benchmark, window_words, slop
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that ``find_contamination`` reports as clean, preserving all columns."""
    docs = deduplicate_by_id(docs)
    flagged = _compute_contamination(
        select_texts(docs), benchmark, window_words, slop=0
    ).filter("contaminated")
    return exclude_ids(docs, flagged)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        index = store(build_index(docs))
        windows = store(_build_benchmark_windows(benchmark, window_words))
        is_exact = col("end") - col("start") == col("length")
        match = struct("start", "end", "item_id", is_exact.alias("exact"))
        matches_by_doc = (
            search_phrases(index, windows, slop)
            .join(windows.drop("terms"), "phrase_id")
            .groupBy("doc_id")
            .agg(sort_array(collect_set(match)).alias("matches"))
        )
        exact_matches = F.filter("matches", lambda m: m["exact"])
        item_ids = sort_array(array_distinct(array_compact(exact_matches["item_id"])))
        return materialize(
            document_lengths(index)
            .join(matches_by_doc, "doc_id", "left")
            .withColumn("matches", coalesce("matches", array()))
            .withColumns(
                {"n_hit": _count_covered_words(exact_matches), "items": item_ids}
            )
            .withColumn("contaminated", col("n_hit") > 0)
        )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(terms: Column) -> Column:
        length = least(size(terms), lit(window_words))

        def window_at(start: Column) -> Column:
            return transform(sequence(start, start + length - 1), lambda i: terms[i])

        return when(
            length > 0, transform(sequence(lit(0), size(terms) - length), window_at)
        )

    windows = explode(let(extract_terms("text"), build_windows))
    return (
        benchmark.select(
            col("item_id").cast("string").alias("item_id"), windows.alias("terms")
        )
        .distinct()
        .withColumns(
            {"length": size("terms"), "phrase_id": monotonically_increasing_id()}
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["covered"]
