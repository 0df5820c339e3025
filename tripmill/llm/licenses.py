"""Detect license names and notices using a positional index of each template's rarest words.

Words are weighted by inverse document frequency (IDF) in the corpus, and only the rarest in each
template are indexed. Each occurrence of an indexed word implies a start position for its template.
Occurrences that agree on that position form a match if the template's key phrases appear verbatim.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tripmill.llm.corpus import (
    TERM_PATTERN,
    let,
    deduplicate_by_id,
    extract_terms,
    select_texts,
)
from tripmill.llm.license_templates import TEMPLATES, Template


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    n_rare_words: int = 12,
    max_drift: int = 8,
    min_score: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted license ``matches`` for each document.

    Each match holds the ``start`` of its first key phrase (a zero-based word index), the
    ``template`` name, its ``label`` and a ``score``: the IDF-weighted fraction of the template's
    ``n_rare_words`` rarest words found within ``max_drift`` words of their expected position.
    Matches may overlap or tie.

    Null and empty texts have no words, and long texts are not truncated. Null and duplicate ids are
    handled as in ``deduplicate_by_id``. Empty input produces an empty result.
    """
    texts_df = select_texts(deduplicate_by_id(docs))
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    idf = _inverse_document_frequencies(texts_df, vocabulary)
    postings = [
        row
        for template in templates
        for row in _build_postings(template, idf, n_rare_words)
    ]
    # Safe to broadcast: the index has a few rows per template, regardless of corpus size.
    index_df = broadcast(
        texts_df.sparkSession.createDataFrame(pa.Table.from_pylist(postings))
    )
    indexed_words = sorted({posting["word"] for posting in postings})
    radius = max(len(posting["phrase"]) for posting in postings) - 1

    candidate_phrase = F.slice("around", radius + 1 - col("in_phrase"), size("phrase"))
    drift_window = (
        Window.partitionBy("doc_id", "template")
        .orderBy(col("at") - col("offset"))
        .rangeBetween(-max_drift, max_drift)
    )
    matched_weights = sort_array(
        collect_set(struct("offset", "share")).over(drift_window)
    )["share"]
    score = F.round(aggregate("found", lit(0.0), lambda acc, weight: acc + weight), 6)
    verified_phrase = when(candidate_phrase == col("phrase"), col("phrase_number"))
    is_match = expr("verified = 0 AND size(all_verified) = n_phrases") & (
        score >= min_score
    )
    start = (col("at") - col("in_phrase")).alias("start")
    match = when(is_match, struct(start, "template", "label", score.alias("score")))
    return (
        _find_occurrences(texts_df, indexed_words, radius)
        .join(index_df, "word", "left")
        .withColumn("verified", verified_phrase)
        .repartition("doc_id")
        .withColumns(
            {
                "found": matched_weights,
                "all_verified": collect_set("verified").over(drift_window),
            }
        )
        .groupBy("doc_id", "n_words")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(TERM_PATTERN, text.encode().lower().decode())


def _inverse_document_frequencies(
    texts_df: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents.

    An empty-string token is appended to every document to get the document count in the same pass.
    """
    doc_terms = array_distinct(
        F.filter(extract_terms("text"), lambda word: word.isin(vocabulary))
    )
    words_df = texts_df.select(explode(array_append(doc_terms, "")).alias("word"))
    doc_freqs = dict(words_df.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    template: Template, idf: Mapping[str, float], n_rare_words: int
) -> Iterator[dict]:
    """Yield postings for the template's rarest words and the rarest word of each key phrase."""
    words = _tokenize(template.text)
    phrases = [_tokenize(phrase) for phrase in template.key_phrases] or [words]

    def get_weight(offset: int) -> float:
        return idf[words[offset]]

    phrase_entries = []
    for phrase_number, phrase in enumerate(phrases):
        starts = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(
                f"{template.name} lacks its key phrase {' '.join(phrase)!r}"
            )
        offset = max(range(starts[0], starts[0] + len(phrase)), key=get_weight)
        phrase_entries.append((offset, phrase_number, phrase, offset - starts[0]))
    rare_offsets = sorted(range(len(words)), key=get_weight, reverse=True)[
        :n_rare_words
    ]
    phrase_offsets = {offset for offset, *_ in phrase_entries}
    total_weight = sum(map(get_weight, phrase_offsets.union(rare_offsets)))
    word_entries = [
        (offset, None, [], 0) for offset in rare_offsets if offset not in phrase_offsets
    ]
    for offset, phrase_number, phrase, offset_in_phrase in (
        phrase_entries + word_entries
    ):
        yield {
            "word": words[offset],
            "template": template.name,
            "label": template.label,
            "offset": offset,
            "share": get_weight(offset) / total_weight,
            "n_phrases": len(phrases),
            "phrase_number": phrase_number,
            "phrase": phrase,
            "in_phrase": offset_in_phrase,
        }


def _find_occurrences(
    texts_df: DataFrame, indexed_words: list[str], radius: int
) -> DataFrame:
    """Return each indexed ``word`` occurrence with its position (``at``) and context (``around``).

    A document with no occurrences gets a single row with nulls in these columns.
    """

    def scan_words(words: Column) -> Column:
        def build_occurrence(pos: Column) -> Column:
            context = array(
                *(get(words, pos + offset) for offset in range(-radius, radius + 1))
            )
            return struct(
                words[pos].alias("word"), pos.alias("at"), context.alias("around")
            )

        positions = array_compact(
            transform(words, lambda w, pos: when(w.isin(indexed_words), pos))
        )
        n_words = size(words).cast("long").alias("n_words")
        return array(
            struct(n_words, transform(positions, build_occurrence).alias("found"))
        )

    scanned_df = texts_df.select(
        "doc_id", inline(let(extract_terms("text"), scan_words))
    )
    return scanned_df.select("doc_id", "n_words", inline_outer("found"))
