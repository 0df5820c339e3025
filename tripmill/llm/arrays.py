"""NumPy and Arrow helpers for processing a batch of texts within a task.

Variable-length sequences are stored as a flat array plus *offsets*, which mark the start of each
sequence and the end of the last one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables for word splitting. Each maps its separator bytes to a space.
WHITESPACE_TRANSLATION = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWERCASE_WHITESPACE_TRANSLATION = WHITESPACE_TRANSLATION.lower()
LOWERCASE_PUNCTUATION_TRANSLATION = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Each code is an index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray
    ) -> EncodedWords:
        """Split ``data`` into words at the byte positions ``starts`` and dictionary-encode them."""
        encoded = to_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array, translation: bytes) -> EncodedWords:
    """Split non-null texts into dictionary-encoded words."""
    data, _, lengths, offsets = _find_words(texts, translation)
    return EncodedWords.cut(
        data[data != _SPACE], lengths_to_offsets(lengths)[:-1], offsets
    )


def hash_words(texts: pa.Array, translation: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in non-null texts, and the per-text offsets.

    Each word is read in 8-byte chunks, and the chunk hashes are summed.
    """
    data, starts, lengths, offsets = _find_words(texts, translation)
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    )

    def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        chunks = uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        return mix64(chunks + lengths.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_extra)
    pos = 8 * ranges(np.ones_like(n_extra), n_extra)
    np.add.at(
        hashes, word_idx, hash_chunks(starts[word_idx] + pos, lengths[word_idx] - pos)
    )
    return hashes, offsets


def _find_words(texts: pa.Array, translation: bytes) -> tuple[np.ndarray, ...]:
    """Return the translated bytes, word starts, word lengths and per-text word offsets."""
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    in_word = data != _SPACE
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:])
    return data, starts, ends + 1 - starts, np.searchsorted(starts, offsets)


def to_python_list(values: pa.Array) -> list:
    """Convert to a Python list. Much faster than ``to_pylist`` for strings and bytes."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(), lengths_to_offsets(
        values.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``data``, split at ``offsets``."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_int32_lists(values: pa.Array) -> pa.Array:
    """Serialize each list of integers as little-endian int32 bytes."""
    flat_values, offsets = flatten_values(values)
    return to_binary_array(flat_values.astype("<i4", copy=False), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def expand_words(words: EncodedWords, expansions: pa.Array) -> pa.Array:
    """Map each word code to its list in ``expansions`` and concatenate the lists per text."""
    values, offsets = flatten_values(expansions.take(words.codes))
    return to_list_array(values, offsets[words.offsets])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices whose sizes each sum to about ``target_size``."""
    starts = run_starts(np.cumsum(sizes) // target_size).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
