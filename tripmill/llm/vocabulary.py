"""A byte-level BPE vocabulary with pre-tokenization, merging and decoding."""

from __future__ import annotations

import heapq
import itertools
import json
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tripmill.llm import arrays

# Contraction suffixes that byte-level tokenizers split into separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_LETTER, _NUMBER, _OTHER, _WHITE = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """Holds the bytes of each token, the ids of byte and special tokens, and the ranked merges."""

    tokens: pa.Array
    byte_ids: list[int]
    special_ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, rejecting anything other than byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
        }
        tokens |= {token_id: content for content, token_id in special_ids.items()}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            [
                ids[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            special_ids,
            {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)},
        )

    def split(self, texts: pa.Array) -> arrays.EncodedWords:
        """Pre-tokenize texts into words, each of which is merged independently.

        A word is a special token, a contraction, or a run of letters, numbers, whitespace or other
        characters. When whitespace precedes another run, its last character is split off, and is
        prepended to that run if it is a plain space.
        """
        data, offsets = arrays.flatten_bytes(texts)
        content = data.tobytes()
        char_classes = _classify_bytes(data)
        special_spans = self._special_spans(content, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        whitespace_ends = np.flatnonzero(
            (char_classes[:-1] == _WHITE) & is_start[1:-1] & ~is_boundary[1:-1]
        )
        is_start[whitespace_ends[data[whitespace_ends] == ord(" ")] + 1] = False
        while (is_continuation := _is_continuation_byte(data[whitespace_ends])).any():
            whitespace_ends -= is_continuation
        is_start[whitespace_ends] = True

        for match in _CONTRACTION.finditer(content):
            start, end = match.span()
            if is_start[start] and not is_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        word_starts = np.flatnonzero(is_start[:-1])
        return arrays.EncodedWords.cut(
            data, word_starts, np.searchsorted(word_starts, offsets)
        )

    def _special_spans(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        found_tokens = sorted(
            (s for s in self.special_ids if s in content), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        text_spans = itertools.pairwise(offsets) if found_tokens else ()
        spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(content, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def merge(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-rank pair, leftmost first on ties.

        Candidate pairs are kept in a heap, so a word of n bytes takes O(n log n) time.
        """
        if word in self.special_ids:
            return [self.special_ids[word]]
        get_merge = self.merges.get
        ids = [None, *(self.byte_ids[byte] for byte in word), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (m, pos)
            for pos, m in enumerate(map(get_merge, itertools.pairwise(ids)))
            if m
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_merge((ids[pos], ids[right])) is merge:
                ids[pos], ids[right] = merge[1], None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if candidate := get_merge((ids[left], ids[next_pos[left]])):
                        heapq.heappush(heap, (candidate, left))
        return [token for token in ids if token is not None]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode id lists to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids, offsets = arrays.flatten_values(ids)
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        data, token_offsets = arrays.flatten_bytes(
            self.tokens.take(pa.array(flat_ids, mask=is_unknown))
        )
        contents = arrays.to_python_list(
            arrays.to_binary_array(data, token_offsets[offsets])
        )
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible bytes represent themselves; others use U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    table = bytes(map(_classify_code_point, range(128))).ljust(256)
    char_classes = np.frombuffer(bytearray(data.tobytes().translate(table)), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, codes = np.unique(code_points, return_inverse=True)
    char_indices = np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    char_classes[non_ascii] = np.array(
        list(map(_classify_code_point, distinct.tolist())), np.uint8
    )[codes][char_indices]
    return char_classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1:
            return char_class
    return _WHITE
