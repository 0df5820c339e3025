"""Compile a regex to a Boolean trigram query that every text containing a match satisfies.

Based on Cox (2012), using Python's regex parser for the syntax tree. Trigrams are lowercased and
limited to printable ASCII, so a query is valid regardless of the flags the regex sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

from pyspark.sql import Column
from pyspark.sql.functions import array_contains

from tripmill.functions.columns import all_of, any_of

_MAX_EXACT_STRINGS = 16
# Java parses nested character classes and intersections differently from Python.
_JAVA_CLASS = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[")

# All strings that a subexpression can match, or None if there are too many.
ExactStrings = frozenset[str] | None


@dataclass(frozen=True)
class TrigramQuery:
    """Trigrams and subqueries, combined with AND if ``needs_all`` is set and with OR otherwise."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams whose postings are needed to evaluate this query."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a predicate that is true if a document with ``doc_trigrams`` may match."""
        conditions = (
            (
                array_contains(doc_trigrams, part)
                if isinstance(part, str)
                else part.holds(doc_trigrams)
            )
            for part in self.parts
        )
        return all_of(conditions) if self.needs_all else any_of(conditions)


ANY_TEXT = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a pattern's query, or ``ANY_TEXT`` if it needs no trigram or uses Java-only syntax."""
    if _JAVA_CLASS.search(pattern):
        return ANY_TEXT
    try:
        tree = _parser.parse(pattern)
    except re.error:
        return ANY_TEXT
    return _require_trigrams(*_analyze_sequence(tree))


def _analyze_sequence(nodes: Iterable[tuple]) -> tuple[ExactStrings, TrigramQuery]:
    """Take the cross product of adjacent small exact-string sets so trigrams can span nodes."""
    prefixes, required = frozenset([""]), []
    for node in nodes:
        exact_strings, query = _analyze_node(*node)
        if exact_strings and len(prefixes) * len(exact_strings) <= _MAX_EXACT_STRINGS:
            prefixes = frozenset(
                prefix + suffix for prefix in prefixes for suffix in exact_strings
            )
        else:
            required.append(_require_trigrams(prefixes, query))
            prefixes = exact_strings or frozenset([""])
    return (
        (None, _require_trigrams(prefixes, _and_queries(required)))
        if required
        else (prefixes, ANY_TEXT)
    )


def _analyze_node(opcode, argument) -> tuple[ExactStrings, TrigramQuery]:
    match str(opcode):
        case "LITERAL":
            return _expand_char_class([argument]), ANY_TEXT
        case "RANGE":
            return _expand_char_class(range(argument[0], argument[1] + 1)), ANY_TEXT
        case "IN":
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return frozenset([""]), ANY_TEXT
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = argument
            if min_count > 0:
                return None, _require_trigrams(
                    *_analyze_sequence(list(body) * min(min_count, 3))
                )
            if max_count == 1:
                return _analyze_alternation(
                    [_analyze_sequence(body), _analyze_sequence([])]
                )
    return None, ANY_TEXT


def _expand_char_class(code_points: Iterable[int]) -> ExactStrings:
    if all(ord(" ") <= code_point <= ord("~") for code_point in code_points):
        return frozenset(chr(code_point).lower() for code_point in code_points)
    return None


def _analyze_alternation(
    branches: list[tuple[ExactStrings, TrigramQuery]],
) -> tuple[ExactStrings, TrigramQuery]:
    if all(exact_strings for exact_strings, _ in branches):
        all_strings = frozenset().union(
            *(exact_strings for exact_strings, _ in branches)
        )
        if len(all_strings) <= _MAX_EXACT_STRINGS:
            return all_strings, ANY_TEXT
    return None, _or_queries(_require_trigrams(*branch) for branch in branches)


def _require_trigrams(exact_strings: ExactStrings, query: TrigramQuery) -> TrigramQuery:
    """Extend ``query`` to also require all trigrams of at least one exact string."""
    string_queries = (
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in exact_strings or [""]
    )
    return _and_queries([query, _or_queries(string_queries)])


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = (query.parts if query.needs_all else {query} for query in queries)
    return TrigramQuery(True, frozenset().union(*parts))


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if ANY_TEXT in alternatives:
        return ANY_TEXT
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )
