"""Document quality scoring with weak supervision, using only Spark's built-in functions.

Each rule is a labeling function that votes for or against a document, or abstains. Rule accuracies
are estimated from their agreement by expectation-maximisation (Dawid and Skene, 1979), without
ground-truth labels. A document's score is its posterior probability of being good, so a single
negative vote from an unreliable rule doesn't reject it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count_distinct,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmill.functions.columns import true_condition_names
from tripmill.llm.corpus import WORD_PATTERN, let, select_texts, total
from tripmill.sinks.scratch import materialize

WINDOW_WORDS = 8
MAX_RULES = 12
BASE_REJECT_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Common English insults.
_INSULTS = (
    "bastard clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum stupid "
    "trash worthless"
).split()

# Metrics computed by counting regex matches.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_letterless_words": r"[^\p{L}\s](?<!\S\S)[^\p{L}\s]*+(?!\S)",
    "n_insults": rf"(?i)\b(?:{'|'.join(_INSULTS)})s?\b",
}


@dataclass(frozen=True)
class Rule:
    """A labeling function with two SQL conditions on document metrics. It abstains if neither holds."""

    name: str
    objects_if: str
    approves_if: str = "false"

    def vote(self) -> Column:
        """Return -1 for a negative vote, 1 for a positive vote, or 0 to abstain."""
        return (
            when(expr(self.objects_if), -1).when(expr(self.approves_if), 1).otherwise(0)
        )


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words AND n_words > 0",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "real_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    Rule("stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"),
    Rule(
        "variety",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    Rule("insults", "n_insults >= 2"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and the log-likelihood ratios of positive and negative votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its metrics."""
        prior_log_odds, pos_weights, neg_weights = self.log_odds()
        evidence = (
            lit([neg_weight, 0.0, pos_weight])[rule.vote() + 1]
            for rule, pos_weight, neg_weight in zip(
                self.rules, pos_weights.tolist(), neg_weights.tolist()
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior_log_odds))))


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score every row, returning ``doc_id``, metrics, ``objections``, ``quality`` and filter flags.

    ``objections`` lists the rules that voted against the text. ``kept`` is true if ``quality``, the
    posterior, is at least ``threshold`` and the text isn't ``base_failed`` (under 20 words, or over
    30% repetition). Null and empty texts have no words, so they fail. Long texts are not truncated.
    Rows with null or duplicate ids are scored like any other. Empty input produces empty output.
    """
    return _with_quality_columns(select_texts(docs), rules, threshold)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their original columns."""
    texts = select_texts(docs, struct("*").alias("row"))
    return _with_quality_columns(texts, rules, threshold).filter("kept").select("row.*")


def _with_quality_columns(
    texts: DataFrame, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    metrics = materialize(measure(texts))
    quality_cols = {
        "objections": true_condition_names(
            {rule.name: rule.vote() < 0 for rule in rules}
        ),
        "quality": fit_label_model(metrics, rules).posterior(),
        "base_failed": expr(BASE_REJECT_CONDITION),
    }
    passes_filter = ~col("base_failed") & (col("quality") >= threshold)
    return (
        metrics.withColumns(quality_cols)
        .withColumn("kept", passes_filter)
        .drop("text_hash")
    )


def measure(texts: DataFrame) -> DataFrame:
    """Replace ``text``, which must be non-null, with ``text_hash`` and the metrics the rules use."""
    words, lines = col("words"), col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_distinct_words": size(array_distinct(words)),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_repeat_words": let(_word_ngrams(words), _count_repeated_ngram_words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in _COUNT_PATTERNS.items()
        },
    }
    text_cols = {
        "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "text_hash": xxhash64("text"),
    }
    metric_cols = {name: count.cast("long") for name, count in counts.items()}
    return (
        texts.withColumns(text_cols)
        .withColumns(metric_cols)
        .drop("text", "words", "lines")
    )


def _word_ngrams(words: Column) -> Column:
    """Return all n-grams of ``WINDOW_WORDS`` words as strings."""
    ngram_pattern = rf"(?<![^ ])(?=([^ ]++{' [^ ]++' * (WINDOW_WORDS - 1)}))[^ ]++ "
    return regexp_extract_all(concat_ws(" ", words), lit(ngram_pattern), 1)


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent, which bounds the cost at O(n log n) for long texts.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_entries, i + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(WINDOW_WORDS))

        return total(transform(starts, count_until_next))

    entries = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    all_distinct = size(array_distinct(ngrams)) == size(ngrams)
    starts = let(sort_array(entries), find_duplicate_starts)
    return when(all_distinct, 0).otherwise(let(starts, count_covered_words))


def fit_label_model(
    metrics: DataFrame, rules: Sequence[Rule] = RULES, max_iterations: int = 200
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all distinct texts.

    Spark counts the texts per vote pattern. Twelve rules produce at most 3^12 patterns regardless
    of corpus size, and the EM iterations need only those counts. Weak priors stabilize the
    estimates on small corpora, and each rule is constrained to be no worse than chance.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    patterns = sorted(
        metrics.groupBy(array(*(rule.vote() for rule in rules)))
        .agg(count_distinct("text_hash"))
        .collect()
    )
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules))
    counts = np.array([count for _, count in patterns], float)
    pos_votes = votes > 0
    neg_votes = votes < 0
    voted = votes != 0

    def run_m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        sensitivity = _share(good_counts @ pos_votes, good_counts @ voted, prior=0.99)
        specificity = _share(bad_counts @ neg_votes, bad_counts @ voted, prior=0.3)
        good_share = _share(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), prior=0.8
        )
        return LabelModel(
            rules, good_share, sensitivity, np.maximum(specificity, 1 - sensitivity)
        )

    good_counts = np.zeros_like(counts)
    model = run_m_step(good_counts, good_counts)
    for _ in range(max_iterations):
        prior_log_odds, pos_weights, neg_weights = model.log_odds()
        expected = counts / (
            1
            + np.exp(
                -(prior_log_odds + pos_votes @ pos_weights + neg_votes @ neg_weights)
            )
        )
        if np.allclose(expected, good_counts, rtol=1e-9):
            break
        good_counts = expected
        model = run_m_step(good_counts, counts - good_counts)
    return model


def _share(numerator, denominator, prior: float, pseudocount: int = 20):
    return (numerator + prior * pseudocount) / (denominator + pseudocount)
