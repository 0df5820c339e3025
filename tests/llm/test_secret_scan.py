"""Test secret scanning against a full scan in Python. All credentials here are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tripmill.llm.queries import secret_spans
from tripmill.llm.secret_scan import RULES
from tripmill.llm.trigram_query import ANY_TEXT, build_trigram_query

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PLAIN_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def satisfies(text, query):
    matches = (
        p in text if isinstance(p, str) else satisfies(text, p) for p in query.parts
    )
    return all(matches) if query.needs_all else any(matches)


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z]+", {"aki", "kia"}),
        ("ab[cd]e", {"abc", "bce", "abd", "bde"}),
        ("abc.*xyz", {"abc", "xyz"}),
        ("(?:ab){2,}", {"aba", "bab"}),
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams() == trigrams
    assert not satisfies(min(trigrams), build_trigram_query(pattern))


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|x", "(abc)?", "a[^b]c", "éüö", r"\p{L}abc", "[a[b]]cde"],
)
def test_query_without_required_trigrams_matches_any_text(pattern):
    assert build_trigram_query(pattern) == ANY_TEXT


PATTERNS = st.recursive(
    st.sampled_from(["a", "bc", "Def", "[ab]", "[^a]", "[c-f]", ".", "é", r"\d"]),
    lambda parts: st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, parts, parts),
        st.builds(
            "(?:{}){}".format, parts, st.sampled_from(["?", "{0,2}", "{1,3}", "{2}"])
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERNS | st.sampled_from([rule.pattern for rule in RULES[1:4]]), st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    assert satisfies(text.lower(), build_trigram_query(pattern))
