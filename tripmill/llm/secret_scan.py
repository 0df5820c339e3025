"""Scan documents for credentials using a trigram index and only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. The postings for those trigrams identify
candidate documents, and the regex runs only on the candidates. A rule with no required trigrams
runs on every document.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from tripmill.llm.corpus import let, deduplicate_by_id, select_texts
from tripmill.llm.trigram_query import build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture ``group`` is shorter than
    ``min_length`` characters are filtered out after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The published formats of some common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one row per ``trigram`` and ``doc_id`` from lowercased text.

    Index all trigrams to support new rules later. For a single scan, pass only the ``trigrams``
    that its rules need.
    """

    def extract_trigrams(text: Column) -> Column:
        if trigrams is None:
            return array_distinct(regexp_extract_all(text, lit("(?=([ -~]{3}))"), 1))
        query_trigrams = lit(sorted(trigrams)).cast("array<string>")
        return F.filter(query_trigrams, lambda trigram: text.contains(trigram))

    doc_trigrams = let(lower("text"), extract_trigrams)
    return select_texts(docs).select(explode(doc_trigrams).alias("trigram"), "doc_id")


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind`` and code point range [``start``, ``end``).

    ``postings`` is an optional prebuilt index of the same documents. Secrets of different kinds may
    have overlapping or identical ranges. Null and empty texts have no matches, and long texts are
    not truncated. Null and duplicate ids are handled as in ``deduplicate_by_id``. Empty input gives
    an empty result.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    texts = select_texts(deduplicate_by_id(docs))
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    if postings is None:
        postings = build_trigram_index(texts, query_trigrams)
    trigrams_by_doc = (
        postings.filter(col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("present"))
    )
    trigrams = coalesce("present", array())
    rule_matches = (
        when(query.holds(trigrams), _extract_matches(rule))
        for rule, query in queries.items()
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end = F.sum(col("gap") + col("length")).over(match_window)
    return (
        texts.join(trigrams_by_doc, "doc_id", "left")
        .select("doc_id", inline(flatten(array_compact(array(*rule_matches)))))
        .withColumns({"start": end - col("length"), "end": end})
        .filter("long_enough")
        .select("doc_id", "kind", "start", "end")
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Extract all matches in ``text``, each with its ``gap`` from the previous match.

    The gaps are needed because Spark doesn't report match offsets.
    """
    segments = arrays_zip(
        split("text", rule.pattern).alias("before"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("part"),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            index.alias("number"),
            length(segment["before"]).alias("gap"),
            length(segment["whole"]).alias("length"),
            (length(segment["part"]) >= rule.min_length).alias("long_enough"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        to_match_struct,
    )
    return when(col("text").rlike(rule.pattern), matches)
