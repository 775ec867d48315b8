"""A minimal acyclic finite-state transducer from words to token ids, stored in one file that tasks memory-map.

Words share prefixes as in a trie. Each id is emitted on the earliest arc that determines it, which makes many suffixes
identical, and identical suffixes are stored once (Mihov and Maurel, "Direct Construction of Minimal Acyclic
Subsequential Transducers", 2001). All Python workers on a machine share the mapped pages.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from matchlens.llm.batches import flatten_to_bytes, lengths_to_offsets, spread

# An arc is labelled with a byte or the end-of-word marker. Each state has a bitmap of its outgoing labels.
_END_OF_WORD = 256
_BITMAP_WORDS = _END_OF_WORD // 32 + 1

# (label, output token ids, target state)
_Arc = tuple[int, tuple[int, ...], int]


@dataclass(frozen=True)
class Lexicon:
    """The transducer as flat uint32 arrays. Arcs are sorted by state and label; the last state is the start state."""

    bitmaps: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Self:
        """Build the transducer from a stream of (word, token ids) entries. Words must be distinct and in byte order."""
        states = _build_minimal_states(entries)
        arcs = [arc for state in states for arc in state]
        labels = np.array([label for label, _, _ in arcs], np.uint32)
        sources = np.repeat(np.arange(len(states)), [len(state) for state in states])
        bitmaps = np.zeros(len(states) * _BITMAP_WORDS, np.uint32)
        np.bitwise_or.at(
            bitmaps, sources * _BITMAP_WORDS + labels // 32, np.uint32(1) << labels % 32
        )
        return cls(
            bitmaps,
            lengths_to_offsets(np.bitwise_count(bitmaps))[:-1].astype(np.uint32),
            np.array([target for _, _, target in arcs], np.uint32),
            lengths_to_offsets(
                np.array([len(ids) for _, ids, _ in arcs], np.int64)
            ).astype(np.uint32),
            np.array([token for _, ids, _ in arcs for token in ids], np.uint32),
        )

    @classmethod
    def memory_map(cls, path: str) -> Self:
        """Memory-map a transducer from a local file containing the output of ``to_bytes``."""
        data = np.asarray(np.memmap(path, "<u4", "r"))
        n_arrays = len(fields(cls))
        return cls(*np.split(data[n_arrays:], np.cumsum(data[: n_arrays - 1])))

    def to_bytes(self) -> bytes:
        """Serialise the transducer as a header of array lengths followed by the arrays."""
        arrays = [getattr(self, field.name) for field in fields(self)]
        return (
            np.concatenate(
                [np.array([len(array) for array in arrays], np.uint32), *arrays]
            )
            .astype("<u4")
            .tobytes()
        )

    @property
    def n_states(self) -> int:
        """The number of states in the transducer."""
        return len(self.bitmaps) // _BITMAP_WORDS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the known words, their concatenated token ids, and the token count of each known word.

        The traversal is vectorised: all words advance through the transducer together, one byte per step.
        """
        data, offsets = flatten_to_bytes(words)
        labels = np.insert(data.astype(np.uint32), offsets[1:], _END_OF_WORD)
        starts = offsets[:-1] + np.arange(len(words))
        lengths = np.diff(offsets) + 1
        arcs = np.full(len(labels), -1)
        positions = starts
        state = np.full(len(words), self.n_states - 1, np.uint32)
        while len(positions):
            label = labels[positions]
            bitmap_index = state * _BITMAP_WORDS + (label >> 5)
            bit = np.uint32(1) << (label & 31)
            bitmap = self.bitmaps[bitmap_index]
            arc = self.first_arcs[bitmap_index] + np.bitwise_count(bitmap & (bit - 1))
            has_arc = (bitmap & bit) != 0
            arcs[positions[has_arc]] = arc[has_arc]
            is_active = has_arc & (label != _END_OF_WORD)
            positions = positions[is_active] + 1
            state = self.targets[arc[is_active]]

        is_known = arcs[starts + lengths - 1] >= 0
        traversed_arcs = arcs[spread(starts[is_known], lengths[is_known])]
        output_starts = self.output_offsets[traversed_arcs].astype(np.int64)
        output_lengths = self.output_offsets[traversed_arcs + 1] - output_starts
        counts = np.diff(
            lengths_to_offsets(output_lengths)[lengths_to_offsets(lengths[is_known])]
        )
        return (
            is_known,
            self.outputs[spread(output_starts, output_lengths)].astype(np.int32),
            counts,
        )


def _build_minimal_states(
    entries: Iterable[tuple[bytes, Sequence[int]]],
) -> list[tuple[_Arc, ...]]:
    """Build each state's arcs from sorted entries. A state is frozen once no later word can pass through it."""
    state_ids: dict[tuple[_Arc, ...], int] = {(): 0}
    path: list[list[_Arc]] = [[]]
    previous_word = b""

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = sorted(path.pop())
            common_output = (
                tuple(commonprefix([ids for _, ids, _ in arcs]))
                if len(arcs) > 1
                else arcs[0][1]
            )
            state = tuple(
                (label, ids[len(common_output) :], target)
                for label, ids, target in arcs
            )
            path[-1].append(
                (
                    previous_word[len(path) - 1],
                    common_output,
                    state_ids.setdefault(state, len(state_ids)),
                )
            )

    for word, ids in entries:
        if word <= previous_word and path[-1]:
            raise ValueError(f"{word!r} is out of order")
        freeze_suffix(len(commonprefix([previous_word, word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((_END_OF_WORD, tuple(ids), 0))
        previous_word = word
    freeze_suffix(0)
    return [*state_ids, tuple(sorted(path[0]))]
