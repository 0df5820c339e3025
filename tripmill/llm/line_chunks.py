"""Deduplicate passages using content-defined chunking of lines.

A rolling hash is computed over the line hashes, and a chunk starts at each local minimum.
Boundaries depend only on nearby lines, so a passage is chunked the same way wherever it appears.
A line that is unique in the corpus can't be part of a duplicate and also ends a chunk, which keeps
a passage's first and last lines from being grouped with the surrounding text.

If the surrounding lines are also repeated, the boundaries at a passage's ends can still differ
between occurrences. Each pair of consecutive non-blank lines is therefore compared as well. These
pairs overlap, so they cover a duplicate passage regardless of where the boundaries fall.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    inline_outer,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmill.functions.columns import all_of
from tripmill.llm.corpus import WORD_PATTERN, let, deduplicate_by_id

# Replaces the rolling hash at the start of a run of repeated lines; no hash is smaller.
_EDGE_SENTINEL = -(2**63)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for grouping lines into chunks.

    The rolling hash covers ``window`` lines. Hash-based boundaries are at least ``min_lines``
    apart, and about twice that on average. A line with at least ``paragraph_words`` words is
    treated as an unwrapped paragraph and is also compared on its own.
    """

    window: int = 3
    min_lines: int = 2
    paragraph_words: int = 50


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, original ``n_lines`` and ``removed_lines`` per document.

    A passage of whole lines is removed if a byte-identical copy occurs in a lower ``doc_id`` or
    earlier in the same text. It must contain two non-blank lines or one paragraph, so isolated
    short lines are kept, and leading or trailing blank lines may be too. Lines are split on ``\\n``
    and numbered from 0.

    Null texts stay null and have no lines, empty texts stay empty, and long texts are not
    truncated. Null and duplicate ids are handled as in ``deduplicate_by_id``. Empty input produces
    an empty result.
    """
    return _clean_texts(deduplicate_by_id(docs), config)


def deduplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Clean texts as in ``remove_repeated_chunks`` and drop the documents this leaves blank.

    ``n_chars``, if present, is recomputed for modified texts. Other columns are unchanged.
    """
    docs = deduplicate_by_id(docs)
    return with_cleaned_texts(
        docs, _clean_texts(docs, config), size("removed_lines") > 0
    )


def with_cleaned_texts(
    docs: DataFrame, cleaned_df: DataFrame, is_changed: Column
) -> DataFrame:
    """Replace texts with those in ``cleaned_df``, dropping changed documents with no words left."""
    metadata_df = docs.select(
        "doc_id", struct("*").withField("text", lit("")).alias("row")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    retained_df = cleaned_df.filter(~is_changed | col("text").rlike(WORD_PATTERN))
    return (
        retained_df.join(metadata_df, "doc_id").select(row.alias("row")).select("row.*")
    )


def _clean_texts(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_line_nums = array_except(_array_indices(lines), "removed_lines")
        return array_join(
            transform(retained_line_nums, lambda line_num: lines[line_num]), "\n"
        )

    return mark_repeated_lines(docs, config).select(
        "doc_id",
        when(col("text").isNotNull(), let(_split_lines(), rebuild_text)).alias("text"),
        size(_split_lines()).cast("long").alias("n_lines"),
        "removed_lines",
    )


def mark_repeated_lines(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return ``doc_id``, the original ``text`` and its ``removed_lines``. Ids must be unique.

    The text is needed both to detect duplicates and to remove them. Dropping the other columns lets
    both steps reuse one shuffle.
    """
    texts_df = docs.select("doc_id", "text")
    lines = _split_lines()
    empty_array = array()

    def chunk_lines(lines: Column) -> Column:
        repeated_line_nums = array_except(
            _array_indices(lines), coalesce("unique_lines", empty_array)
        )
        return let(
            repeated_line_nums,
            lambda line_nums: _build_chunks(lines, line_nums, config),
        )

    chunked_df = texts_df.join(_find_unique_lines(texts_df), "doc_id", "left").select(
        "doc_id", "text", let(lines, chunk_lines).alias("chunks")
    )
    duplicate_spans = array_except("chunks.span", coalesce("first_spans", empty_array))
    removed_lines = sort_array(
        array_distinct(flatten(transform(duplicate_spans, _expand_span)))
    )
    joined_df = chunked_df.join(_find_first_occurrences(chunked_df), "doc_id", "left")
    return joined_df.select("doc_id", "text", removed_lines.alias("removed_lines"))


def _split_lines() -> Column:
    return coalesce(split("text", "\n"), array())


def _find_unique_lines(texts_df: DataFrame) -> DataFrame:
    """Return, per document, the numbers of the lines whose hash is unique in the corpus.

    Map-side aggregation keeps frequent lines from causing skew.
    """
    return (
        texts_df.select(
            "doc_id", posexplode(split("text", "\n")).alias("number", "line")
        )
        .groupBy(xxhash64("line"))
        .agg(
            count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("number").alias("at"),
        )
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(collect_list("at").alias("unique_lines"))
    )


def _find_first_occurrences(chunked_df: DataFrame) -> DataFrame:
    """Return, per document, the spans that are the first occurrence of their chunk.

    Grouping by the chunk body as well as its hash guards against hash collisions.
    """
    return (
        chunked_df.select("doc_id", inline_outer("chunks"))
        .filter(col("body").isNotNull())
        .groupBy(xxhash64("body"), "body")
        .agg(F.min(struct("doc_id", "span")).alias("first"))
        .groupBy("first.doc_id")
        .agg(collect_list("first.span").alias("first_spans"))
    )


def _build_chunks(
    lines: Column, repeated_line_nums: Column, config: ChunkingConfig
) -> Column:
    """Group repeated lines into candidate chunks for removal, each with ``span`` and ``body``."""

    def build_spans(starts: Column) -> Column:
        def build_span(start: Column, i: Column) -> Column:
            end = coalesce(get(starts, i + 1), size(repeated_line_nums))
            return _pack_span(repeated_line_nums[start], repeated_line_nums[end - 1])

        return transform(starts, build_span)

    def has_multiple_nonblank_lines(span: Column) -> Column:
        return (
            size(
                F.filter(
                    _expand_span(span),
                    lambda line_num: lines[line_num].rlike(WORD_PATTERN),
                )
            )
            > 1
        )

    def is_paragraph(line_num: Column) -> Column:
        return lines[line_num].rlike(rf"^(?:\s*+\S++){{{config.paragraph_words}}}")

    def build_chunk(span: Column) -> Column:
        body = array_join(
            transform(_expand_span(span), lambda line_num: lines[line_num]), "\n"
        )
        return struct(span.alias("span"), body.alias("body"))

    line_hashes = transform(
        repeated_line_nums, lambda line_num: xxhash64(lines[line_num])
    )
    rolling_hashes = let(
        line_hashes,
        lambda hashes: _rolling_hashes(hashes, repeated_line_nums, config.window),
    )
    starts = let(
        rolling_hashes, lambda hashes: _local_minima(hashes, config.min_lines - 1)
    )
    chunk_spans = F.filter(let(starts, build_spans), has_multiple_nonblank_lines)
    paragraph_spans = transform(
        F.filter(repeated_line_nums, is_paragraph), lambda n: _pack_span(n, n)
    )
    spans = array_distinct(
        concat(
            chunk_spans, _line_pair_spans(lines, repeated_line_nums), paragraph_spans
        )
    )
    return transform(spans, build_chunk)


def _line_pair_spans(lines: Column, repeated_line_nums: Column) -> Column:
    """Return the span from each non-blank line to the next, if every line in it is repeated."""

    def build_spans(positions: Column) -> Column:
        def build_span(pos: Column, i: Column) -> Column:
            next_pos = get(positions, i + 1)
            first_line = repeated_line_nums[pos]
            last_line = get(repeated_line_nums, next_pos)
            return when(
                last_line - first_line == next_pos - pos,
                _pack_span(first_line, last_line),
            )

        return F.filter(
            transform(positions, build_span), lambda pair_span: pair_span.isNotNull()
        )

    nonblank_positions = F.filter(
        _array_indices(repeated_line_nums),
        lambda pos: lines[repeated_line_nums[pos]].rlike(WORD_PATTERN),
    )
    return let(nonblank_positions, build_spans)


def _rolling_hashes(hashes: Column, line_nums: Column, window_size: int) -> Column:
    """Compute a cyclic polynomial hash of each line's trailing window within its contiguous run."""

    def hash_window(line_hash: Column, i: Column) -> Column:
        def is_in_run(lag: int) -> Column:
            return get(line_nums, i - lag) == line_nums[i] - lag

        def rotate_lagged_hash(lag: int) -> Column:
            lagged_hash = hashes[i - lag]
            rotated_hash = shiftleft(lagged_hash, lag).bitwiseOR(
                shiftrightunsigned(lagged_hash, 64 - lag)
            )
            return when(is_in_run(lag), rotated_hash).otherwise(0)

        combined = reduce(
            lambda a, b: a.bitwiseXOR(b),
            map(rotate_lagged_hash, range(1, window_size)),
            line_hash,
        )
        return when(is_in_run(1), combined).otherwise(_EDGE_SENTINEL)

    return transform(hashes, hash_window)


def _local_minima(hashes: Column, radius: int) -> Column:
    """Return the indices of edge sentinels and of strict local minima within ``radius``."""

    def is_minimum(i: Column) -> Column:
        offsets = (offset for offset in range(-radius, radius + 1) if offset)
        is_smallest = all_of(hashes[i] < get(hashes, i + offset) for offset in offsets)
        return (hashes[i] == _EDGE_SENTINEL) | is_smallest

    return F.filter(_array_indices(hashes), is_minimum)


def _array_indices(values: Column) -> Column:
    return transform(values, lambda _, i: i)


def _pack_span(first_line: Column, last_line: Column) -> Column:
    """Pack two line numbers into a long: set operations hash longs but compare structs pairwise."""
    return shiftleft(first_line.cast("long"), 32) + last_line


def _expand_span(span: Column) -> Column:
    return sequence(shiftright(span, 32).cast("int"), (span % 2**32).cast("int"))
