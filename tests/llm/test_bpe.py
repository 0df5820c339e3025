"""Test BPE against the tokenizers library, and the transducer against its lexicon."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tripmill.llm.corpus import tokenizer_path
from tripmill.llm.queries import bpe_round_trip
from tripmill.llm.transducer import Transducer
from tripmill.llm.vocabulary import Vocabulary

deterministic_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"  ''stlrevmd1!\n\té٣ 　\x85\x1c🙂", "<|endoftext|>", "<|"]
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path("byte_bpe_50k.json"))


@deterministic_settings
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
    )
)
def test_split_and_merge_match_reference_tokenizer(vocabulary, library, texts):
    words = vocabulary.split(pa.array(texts))
    for text, codes in zip(
        texts, np.split(words.codes, words.offsets[1:-1]), strict=True
    ):
        ids = [
            n
            for word in words.distinct.take(codes).to_pylist()
            for n in vocabulary.merge(word)
        ]
        assert ids == library.encode(text).ids


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 400) | st.integers(50_200, 50_300))))
def test_decode_matches_reference_tokenizer(vocabulary, library, sequences):
    decoded = vocabulary.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(tokenizer_path("word_bpe_49k.json"))


WORDS = st.lists(st.sampled_from([0, 97, 255]), max_size=4).map(bytes)


@deterministic_settings
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_lookup_matches_lexicon(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    actual = Transducer.compile(lexicon).look_up(pa.array(words, pa.binary()))
    assert actual.to_pylist() == [lexicon.get(word) for word in words]


def test_transducer_shares_common_suffixes():
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 8, b"ing": 9}
    lexicon = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # Expected keys: w and t; a, l and k; e and d; i, n and g; end of word.
    assert len(Transducer.compile(lexicon).keys) == 2 + 3 + 2 + 3 + 1
