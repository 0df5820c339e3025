"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter, in any script, is assigned a random bipolar (+1/-1) vector. A trigram's vector is the
element-wise product of its letter vectors, each rotated by its position (binding). A text or
language vector is the sum of its trigram vectors (bundling), and each text is assigned the language
with the highest cosine similarity. Trigrams are weighted by the square root of their count so that
a few frequent words don't dominate.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from tripmill.llm import arrays
from tripmill.llm.corpus import map_texts, select_texts

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1024

_CODE_POINT_BITS = 21
_BATCH_BYTES = 512 * 1024
_TRIGRAMS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in ascending order, with one unit-length prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_profiles(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Fit a prototype vector per ``lang``, ignoring rows with a null language or no letters.

    Raises ``ValueError`` for more than 1,024 languages, which bounds the size of the profiles.
    """
    labelled = select_texts(docs, col("lang").cast("string").alias("lang")).filter(
        "lang IS NOT NULL"
    )

    def count_trigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        group_ids, trigrams = _extract_trigrams(batch["text"])
        languages = batch["lang"].dictionary_encode()
        group_ids, trigrams, counts = _count_trigrams(
            languages.indices.to_numpy()[group_ids], trigrams
        )
        labels = languages.dictionary.take(group_ids)
        return pa.record_batch({"lang": labels, "trigram": trigrams, "n": counts})

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            columns = (
                c.to_numpy() for c in (languages.indices, batch["trigram"], batch["n"])
            )
            partial_sums = _sum_trigram_vectors(
                *columns, shape=(len(languages.dictionary), dimensions)
            )
            yield pa.record_batch(
                {"lang": languages.dictionary, "part": list(partial_sums)}
            )

    language_vectors = (
        map_texts(labelled, count_trigrams, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(sum_vectors, "lang string, part array<float>")
        .select("lang", posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(language_vectors) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors, _ = arrays.flatten_values(language_vectors["vector"])
    prototypes = _normalize_rows(vectors.reshape(-1, dimensions)).astype(np.float32)
    return LanguageProfiles(tuple(language_vectors["lang"].to_pylist()), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its text.

    ``score`` is the cosine similarity to the language's prototype, floored at 0; ties go to the
    language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if ``profiles`` is empty. Long texts are not truncated. Rows with a null or duplicate
    ``doc_id`` are processed normally, and empty input gives an empty result.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = profiles_bc.value.languages
        prototypes = profiles_bc.value.prototypes
        shape = len(batch), prototypes.shape[1]
        vectors = _normalize_rows(
            _sum_trigram_vectors(
                *_count_trigrams(*_extract_trigrams(batch["text"])), shape
            )
        )
        undetermined_scores = np.where(vectors.any(axis=1), -np.inf, 0)
        similarities = np.column_stack([undetermined_scores, vectors @ prototypes.T])
        labels = pa.array([UNDETERMINED, *languages]).take(similarities.argmax(axis=1))
        scores = similarities.max(axis=1).clip(0, 1).round(4)
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": labels, "score": scores}
        )

    schema = "doc_id long, lang_pred string, score double"
    return map_texts(select_texts(docs), predict, schema, _BATCH_BYTES)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's text index and the trigram centred on it, packed into one integer."""
    strings = arrays.to_python_list(texts)
    code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
    letters = _lowercase_lookup()[code_points]
    trigrams = (
        (letters[:-2] << 2 * _CODE_POINT_BITS)
        | (letters[1:-1] << _CODE_POINT_BITS)
        | letters[2:]
    )
    text_idx = np.repeat(np.arange(len(strings)), [len(text) + 1 for text in strings])[
        :-1
    ]
    is_letter = letters[1:-1] != 0
    return text_idx[is_letter], trigrams[is_letter]


@cache
def _lowercase_lookup() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.int64
    )


def _count_trigrams(
    group_ids: np.ndarray, trigrams: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count distinct (group id, trigram) pairs. Equal trigrams are contiguous in the result."""
    encoded = pa.array(trigrams).dictionary_encode()
    pairs = np.sort((encoded.indices.to_numpy().astype(np.int64) << 32) | group_ids)
    starts = arrays.run_starts(pairs)
    pairs, counts = pairs[starts], np.diff(starts, append=len(pairs))
    return pairs & 0xFFFFFFFF, encoded.dictionary.to_numpy()[pairs >> 32], counts


def _sum_trigram_vectors(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute the weighted sum of trigram vectors for each group (a text or a language)."""
    sums = np.zeros(shape, np.float32)
    offsets = np.append(arrays.run_starts(trigrams), len(trigrams))
    for start in range(0, len(offsets) - 1, _TRIGRAMS_PER_BATCH):
        batch_offsets = offsets[start : start + _TRIGRAMS_PER_BATCH + 1]
        entries = slice(batch_offsets[0], batch_offsets[-1])
        weights = np.zeros((shape[0], len(batch_offsets) - 1), np.float32)
        weights[group_ids[entries], arrays.parent_indices(batch_offsets)] = np.sqrt(
            counts[entries]
        )
        sums += weights @ trigram_vectors(trigrams[batch_offsets[:-1]], shape[1])
    return sums


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bipolar (+1/-1) vector per trigram. Signs are multiplied by XORing their bits."""
    bits = 0
    for position in range(3):
        code_points = (trigrams >> position * _CODE_POINT_BITS) & (
            2**_CODE_POINT_BITS - 1
        )
        letters, codes = np.unique(code_points, return_inverse=True)
        rotated = np.stack(
            [_letter_bits(cp, position, dimensions) for cp in letters.tolist()]
        )
        bits ^= rotated[codes]
    return (1 - 2 * np.unpackbits(bits, axis=1, count=dimensions).view(np.int8)).astype(
        np.float32
    )


@cache
def _letter_bits(code_point: int, rotation: int, dimensions: int) -> np.ndarray:
    digest = hashlib.shake_128(code_point.to_bytes(4, "little")).digest(
        dimensions // 8 + 1
    )
    bits = np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions)
    return np.packbits(np.roll(bits, rotation))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
