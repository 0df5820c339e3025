"""Map words to token ids with a minimal acyclic finite-state transducer stored in flat arrays.

Common output prefixes are pushed to the earliest possible arc, and equivalent states are merged
(Mihov and Maurel, 2001), so words share both prefixes and suffixes. The arrays are read directly
from a memory-mapped file, so all workers on a machine share one copy.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmill.llm import arrays

# An arc label is either a byte value or the end-of-word marker.
_END, _LABELS = 256, 257

Ids = tuple[int, ...]


class Transducer(NamedTuple):
    """Arcs sorted by ``keys``, which encode state and label. The last state is the start state.

    Arc i leads to ``targets[i]`` and emits ``outputs[offsets[i]:offsets[i + 1]]``.
    """

    keys: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the minimal transducer that maps exactly the words in ``lexicon`` to their ids."""
        states: dict[tuple, int] = {(): 0}

        def build_arcs(words: list[bytes], depth: int) -> list[tuple[int, Ids, int]]:
            arcs = []
            for head, group in itertools.groupby(
                words, lambda word: word[depth : depth + 1]
            ):
                if head:
                    arcs.append((head[0], *build_state(list(group), depth + 1)))
                else:
                    arcs.append((_END, tuple(lexicon[next(group)]), 0))
            return sorted(arcs)

        def build_state(words: list[bytes], depth: int) -> tuple[Ids, int]:
            arcs = build_arcs(words, depth)
            prefix = _common_prefix([ids for _, ids, _ in arcs])
            transitions = tuple(
                (label, ids[len(prefix) :], target) for label, ids, target in arcs
            )
            return prefix, states.setdefault(transitions, len(states))

        start_arcs = build_arcs(sorted(lexicon), 0)
        arcs = [
            (state * _LABELS + label, target, ids)
            for state, transitions in enumerate([*states, start_arcs])
            for label, ids, target in transitions
        ]
        return cls(
            np.array([key for key, _, _ in arcs], np.int64),
            np.array([target for _, target, _ in arcs], np.int64),
            arrays.lengths_to_offsets([len(ids) for _, _, ids in arcs]),
            np.array([token for _, _, ids in arcs for token in ids], np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize the arc count followed by the four arrays, as little-endian 64-bit integers."""
        return np.concatenate([[len(self.keys)], *self]).astype("<i8").tobytes()

    @classmethod
    def memory_map(cls, path: str) -> Transducer:
        """Memory-map a transducer from a local file containing the output of ``to_bytes``."""
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        n_arcs = int(data[0])
        return cls(*np.split(data[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, or null if it isn't in the lexicon. Vectorized across words."""
        if not len(self.keys) or not len(words):
            return pa.nulls(len(words), pa.list_(pa.int32()))
        data, offsets = arrays.flatten_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1)
        positions = offsets[:-1]
        states = np.full(len(positions), self.keys[-1] // _LABELS)
        while len(positions):
            lookup_keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self.keys, lookup_keys).clip(max=len(self.keys) - 1)
            has_arc = self.keys[arcs] == lookup_keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]

        in_lexicon = matched_arcs[offsets[1:] - 1] >= 0
        output_lengths = self.offsets[matched_arcs + 1] - self.offsets[matched_arcs]
        output_lengths *= np.repeat(in_lexicon, np.diff(offsets))
        ids = self.outputs[
            arrays.ranges(self.offsets[matched_arcs], output_lengths)
        ].astype(np.int32)
        id_offsets = pa.array(
            arrays.lengths_to_offsets(output_lengths)[offsets], pa.int32()
        )
        return pa.ListArray.from_arrays(id_offsets, ids, mask=pa.array(~in_lexicon))


def _common_prefix(sequences: list[Ids]) -> Ids:
    prefix, greatest = min(sequences), max(sequences)
    while prefix != greatest[: len(prefix)]:
        prefix = prefix[:-1]
    return prefix
