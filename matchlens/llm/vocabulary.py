"""Vocabulary loading, pre-tokenization and merging for a pretrained byte-level BPE tokenizer."""

import heapq
import json
import re
import sys
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from matchlens.llm.batches import (
    binary_array,
    flatten_to_bytes,
    read_uint64,
    lengths_to_offsets,
    spread,
)

# Contraction suffixes that are split off as separate words.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)

# Words up to this many bytes are merged together in at most as many vectorised steps; longer words each use a heap.
_SHORT_WORD_LENGTH = 48
_NO_MERGE_RANK = 2**30
_SLOT_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token, the added tokens (matched literally), and the BPE merges in rank order."""

    tokens: pa.Array
    byte_ids: np.ndarray
    added: dict[bytes, int]
    merge_pairs: np.ndarray
    merge_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a tokenizer JSON file, raising ``ValueError`` if it is not plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _bytes_to_unicode()
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(alphabet.index, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in added_tokens.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            np.array([token_to_id[character] for character in alphabet], np.int64),
            added_tokens,
            np.array(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                np.int64,
            ),
            np.array([token_to_id[left + right] for left, right in merges], np.int64),
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE tokenizers without normalisation or further options are supported"
        )


def _bytes_to_unicode() -> str:
    """Map bytes to tokenizer characters: printable non-space bytes to themselves, the rest to U+0100 onwards."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    )


class PreTokenizer:
    """Splits texts into added tokens, contractions, whitespace, and runs of letters, numbers or symbols.

    A run may include one leading space.
    """

    def __init__(self, vocabulary: Vocabulary):
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._learn(np.arange(128))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the words in all texts, and each text's offset into it."""
        data, offsets = flatten_to_bytes(texts)
        added_spans = self._added_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[offsets] = is_boundary[added_spans.ravel()] = True

        char_classes = self._kind_of_bytes(data)
        is_split = is_boundary.copy()
        transitions = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        is_split[transitions[data[transitions - 1] != 0x20]] = True

        # Split off the last whitespace character before a word. If it is a space, it becomes the word's prefix.
        last_whitespace = (
            transitions[
                (char_classes[transitions - 1] == _SPACE) & ~is_boundary[transitions]
            ]
            - 1
        )
        for _ in range(2):
            last_whitespace -= data[last_whitespace] >> 6 == 0b10
        is_split[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[: len(data)])
        for suffix in _CONTRACTIONS:
            starts = apostrophes[
                read_uint64(data, apostrophes, len(suffix))
                == int.from_bytes(suffix, "little")
            ]
            starts = starts[
                ~is_boundary[starts + 1] & ~is_boundary[starts + len(suffix) - 1]
            ]
            is_split[starts + 1], is_split[starts + len(suffix)] = False, True

        is_split[
            spread(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
        ] = False
        split_points = np.flatnonzero(is_split)
        return binary_array(data, split_points), np.searchsorted(split_points, offsets)

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_bounds = pairwise(offsets.tolist())
        spans = (
            match.span()
            for start, end in text_bounds
            for match in self._added.finditer(data.data, start, end)
        )
        return np.array(list(spans), np.int64).reshape(-1, 2)

    def _kind_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
        char_classes = self._kinds[:256].take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._learn(np.unique(code_points[self._kinds[code_points] == _UNKNOWN]))
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify and cache code points using the tokenizers library, since classes vary by Unicode version."""
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        for code_point in code_points.tolist():
            samples = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
            matches = (
                kind
                for kind, sample in samples
                if len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)


class BpeMerger:
    """Exact BPE: merges a word's lowest-ranked adjacent token pair, leftmost first, until no merge applies."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._rank_of = {
            pair: rank for rank, pair in enumerate(vocabulary.merge_pairs.tolist())
        }
        self._pairs = np.array([*sorted(self._rank_of), np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [*map(self._rank_of.get, self._pairs[:-1].tolist()), _NO_MERGE_RANK]
        )
        # Most pairs hash to a unique slot. Slots with collisions hold -1 and fall back to binary search.
        slots = _hash_slot(self._pairs[:-1])
        self._slots = np.full(1 << _SLOT_BITS, len(slots), np.int32)
        self._slots[slots] = np.where(
            np.bincount(slots)[slots] == 1, np.arange(len(slots)), -1
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per word. Words must be non-empty."""
        data, offsets = flatten_to_bytes(words)
        lengths = np.diff(offsets)
        # Each token id is stored at the position of its first byte; the other positions hold -1.
        ids = self._vocabulary.byte_ids[data]
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            span = slice(offsets[word_index], offsets[word_index + 1])
            ids[span] = self._merge_long(ids[span].tolist())
        is_short = lengths <= _SHORT_WORD_LENGTH
        self._merge_short(ids, offsets[:-1][is_short], lengths[is_short])
        return ids[ids >= 0].astype(np.int32), np.diff(
            lengths_to_offsets(ids >= 0)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._slots[_hash_slot(pairs)]
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE_RANK
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place, one pair per unfinished word in each iteration."""
        active = spread(starts, lengths)
        ranks = self._ranks(ids[active], np.roll(ids[active], -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE_RANK
            positions = best[can_merge] & 0xFFFFFFFF
            merged_ids = self._vocabulary.merge_ids[ranks[positions]]
            ranks[positions] = self._ranks(
                merged_ids, ids[active.take(positions + 2, mode="clip")]
            )
            ranks[positions - 1] = self._ranks(ids[active[positions - 1]], merged_ids)
            ids[active[positions]], ids[active[positions + 1]] = merged_ids, -1
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1

    def _merge_long(self, ids: list[int]) -> list[int]:
        length = len(ids)
        ids.append(-1)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 2))

        def get_rank(pos: int) -> int | None:
            return (
                None
                if ids[pos] < 0
                else self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])
            )

        heap = sorted(
            rank * length + pos
            for pos in range(length)
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._vocabulary.merge_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, rank * length + changed_pos)
        return ids[:length]


def _hash_slot(pairs: np.ndarray) -> np.ndarray:
    return (
        pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)
