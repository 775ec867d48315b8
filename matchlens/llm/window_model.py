"""A text classifier that scores sliding windows of words with the recurrent network and takes the maximum.

Each word has word-level and character-level features. Both consist of a learned embedding and a
log-count ratio, which measures how much more likely the word, or its character n-grams, are in positive texts
(Wang and Manning, "Baselines and Bigrams", 2012). The ratios let the network learn from a few dozen examples.

Labels apply to whole texts, so training alternates between selecting each text's top-scoring window and fitting
to those windows.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlens.llm import recurrent
from matchlens.llm.batches import (
    flatten_to_bytes,
    read_uint64,
    hash_spans,
    lengths_to_offsets,
    find_runs,
    spread,
)
from matchlens.llm.recurrent import Adam

WINDOW, STRIDE = 32, 24

_HIDDEN_DIM = 8
_EMBEDDING_NAMES = ("word", "trigram")
_EMBEDDING_DIM = 6
_EMBEDDING_BITS = 14
_RATIO_BITS = 22
_NGRAM_SIZES = (4, 5, 6, 7, 8)
# Log-count ratio thresholds, in units of 1/16.
_CLOSE_TO_BEST, _TELLING = 16, 56
# Two embeddings, two log-count ratios and a bias term.
_NUM_FEATURES = 2 * _EMBEDDING_DIM + 3

_WINDOW_BATCH_SIZE = 512
_PASSES, _STEPS_PER_PASS, _BATCH = 2, 200, 128
# The embeddings use a low learning rate because they are large enough to memorise the training set.
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.00002

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``tokens`` index the distinct words, stored space-padded in ``spellings``."""

    tokens: np.ndarray
    text_offsets: np.ndarray
    hashes: np.ndarray
    spellings: np.ndarray
    spelling_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
        starts, lengths, text_offsets = find_runs(_IS_WORD_BYTE.take(data), offsets)
        encoded = pa.array(hash_spans(data, starts, lengths)).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        occurrence = np.empty(len(encoded.dictionary), np.int64)
        occurrence[tokens] = np.arange(len(tokens))
        spellings = data.take(
            spread(starts[occurrence] - 1, lengths[occurrence] + 2), mode="clip"
        )
        spelling_offsets = lengths_to_offsets(lengths[occurrence] + 2)
        spellings[spelling_offsets[:-1]] = spellings[spelling_offsets[1:] - 1] = ord(
            " "
        )
        return cls(
            tokens.copy(),
            text_offsets,
            encoded.dictionary.to_numpy().copy(),
            spellings,
            spelling_offsets,
        )

    def grams(self, sizes: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield, for each size, the n-grams at every position of every distinct word, truncated at the word's end."""
        word_lengths = np.diff(self.letter_offsets)
        starts = spread(self.spelling_offsets[:-1], word_lengths)
        packed_bytes = read_uint64(
            self.spellings,
            starts,
            np.repeat(self.spelling_offsets[1:], word_lengths) - starts,
        )
        return (packed_bytes & np.uint64(256**size - 1) for size in sizes)

    @property
    def letter_offsets(self) -> np.ndarray:
        return self.spelling_offsets - 2 * np.arange(len(self.spelling_offsets))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a token matrix with one column per window, padded with -1, and the text index of each window."""
        n_words = np.diff(self.text_offsets)
        last_start = np.maximum(n_words - WINDOW, 0)
        counts = np.where(n_words > 0, -(-last_start // STRIDE) + 1, 0)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        starts = self.text_offsets[text_ids] + np.minimum(
            STRIDE * spread(np.zeros_like(counts), counts), last_start[text_ids]
        )
        positions = starts + np.arange(WINDOW)[:, None]
        return (
            np.where(
                positions < self.text_offsets[text_ids + 1],
                self.tokens.take(positions, mode="clip"),
                -1,
            ),
            text_ids,
        )


class _WordFeatures(NamedTuple):
    """Per-word input features for the network."""

    word_rows: np.ndarray
    trigram_rows: np.ndarray
    trigram_counts: np.ndarray
    ratios: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        counts = self.trigram_counts[indices]
        trigrams = self.trigram_rows[
            spread(lengths_to_offsets(self.trigram_counts)[indices], counts)
        ]
        return _WordFeatures(
            self.word_rows[indices], trigrams, counts, self.ratios[indices]
        )


@dataclass(frozen=True)
class WindowModel:
    """Trained model weights, with a fixed size of about 9 MB regardless of the training data."""

    network: recurrent.Weights
    embeddings: recurrent.Weights
    ratios: np.ndarray

    @classmethod
    def fit(cls, examples: Iterable[tuple[int, pa.Array]], seed: int = 0) -> Self:
        """Train on ``(label, texts)`` batches. If they contain no words, all scores stay close to 0."""
        rng = np.random.default_rng(seed)
        batches_by_label = ([], [])
        for label, texts in examples:
            batches_by_label[label].append(_TokenizedTexts.of(texts))
        frequencies = _DocumentFrequencies.of(*batches_by_label)
        embeddings = {
            name: np.zeros((1 << _EMBEDDING_BITS, _EMBEDDING_DIM), np.float32)
            for name in _EMBEDDING_NAMES
        }
        model = cls(
            recurrent.init_weights(rng, _NUM_FEATURES, _HIDDEN_DIM),
            embeddings,
            frequencies.ratios(),
        )
        model.network["bias"] -= 3

        # Use leave-one-out ratios for training; otherwise every rare word would leak its text's label.
        ratios = [frequencies.ratios(without=label) for label in (0, 1)]
        optimisers = [
            Adam(model.network, _NETWORK_RATE, decay=0.05),
            Adam(model.embeddings, _EMBEDDING_RATE),
        ]
        for pass_index in range(_PASSES if frequencies.texts.any() else 0):
            top_windows = [
                (
                    *model._top_windows(
                        tokenized, ratios[label], by_network=pass_index > 0
                    ),
                    label,
                )
                for label, batches in enumerate(batches_by_label)
                for tokenized in batches
            ]
            model._descend(top_windows, optimisers, rng)
        return model

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialise a model written by ``to_bytes``."""
        arrays = dict(np.load(io.BytesIO(content)))
        embeddings = {name: arrays.pop(name) for name in _EMBEDDING_NAMES}
        ratios = arrays.pop("ratios")
        return cls(arrays, embeddings, ratios)

    def to_bytes(self) -> bytes:
        """Serialise the weights as an ``.npz`` archive."""
        archive = io.BytesIO()
        np.savez(archive, **self.network, **self.embeddings, ratios=self.ratios)
        return archive.getvalue()

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the maximum window probability for each text, or 0 if it has no words."""
        tokenized = _TokenizedTexts.of(texts)
        tokens, text_ids = tokenized.windows()
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            text_ids,
            recurrent.sigmoid(
                self._logits(_extract_word_features(tokenized, self.ratios), tokens)
            ),
        )
        return pa.array(scores)

    def _vectors(self, features: _WordFeatures) -> np.ndarray:
        """Build one feature vector per word, plus a final zero vector for the padding token -1."""
        vectors = np.zeros((len(features.word_rows) + 1, _NUM_FEATURES), np.float32)
        trigrams = self.embeddings["trigram"].T.take(features.trigram_rows, axis=1)
        trigram_means = (
            np.add.reduceat(
                trigrams, lengths_to_offsets(features.trigram_counts)[:-1], axis=1
            )
            / features.trigram_counts
        )
        vectors[:-1, :_EMBEDDING_DIM] = self.embeddings["word"].take(
            features.word_rows, axis=0
        )
        vectors[:-1, _EMBEDDING_DIM:-3] = trigram_means.T
        vectors[:-1, -3:-1] = features.ratios
        vectors[:-1, -1] = 1
        return vectors

    def _logits(self, features: _WordFeatures, tokens: np.ndarray) -> np.ndarray:
        vectors = self._vectors(features)
        logits = np.empty(tokens.shape[1])
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = tokens[:, start : start + _WINDOW_BATCH_SIZE]
            trace = recurrent.forward(
                self.network, vectors.take(batch, axis=0), batch >= 0
            )
            logits[start : start + _WINDOW_BATCH_SIZE] = trace.logits
        return logits

    def _top_windows(
        self, tokenized: _TokenizedTexts, ratios: np.ndarray, by_network: bool
    ) -> tuple[_WordFeatures, np.ndarray]:
        """Return the flattened word features and the word count of each text's top-scoring window.

        Windows are ranked by logit if ``by_network`` is set, and otherwise (on the first pass) by log-count ratio.
        """
        features, (tokens, text_ids) = (
            _extract_word_features(tokenized, ratios),
            tokenized.windows(),
        )
        scores = (
            self._logits(features, tokens)
            if by_network
            else np.append(features.ratios.sum(1), 0)[tokens].max(0)
        )
        order = np.lexsort((-scores, text_ids))
        top_tokens = tokens[:, order[np.diff(text_ids, prepend=-1) > 0]].T
        return features.take(top_tokens[top_tokens >= 0]), (top_tokens >= 0).sum(axis=1)

    def _descend(
        self,
        top_windows: list[tuple[_WordFeatures, np.ndarray, int]],
        optimisers: list[Adam],
        rng: np.random.Generator,
    ) -> None:
        """Minimise cross-entropy on the selected windows using random mini-batches.

        The learning rate decays linearly so that the last few batches do not determine the model's sensitivity.
        """
        all_features = _WordFeatures(
            *map(
                np.concatenate,
                zip(*(features for features, _, _ in top_windows), strict=True),
            )
        )
        lengths = np.concatenate([lengths for _, lengths, _ in top_windows])
        labels = np.concatenate(
            [
                np.full(len(lengths), label, np.float32)
                for _, lengths, label in top_windows
            ]
        )
        starts = lengths_to_offsets(lengths)
        max_ratio = all_features.ratios.max()
        for lr_scale in np.linspace(1, 0, _STEPS_PER_PASS, endpoint=False).tolist():
            batch = rng.integers(len(labels), size=_BATCH)
            features = all_features.take(spread(starts[batch], lengths[batch]))
            # In unseen data, benign words share n-grams with predictive ones. Simulate this for one word per window.
            augmented = lengths_to_offsets(lengths[batch])[:-1] + rng.integers(
                lengths[batch]
            )
            features.ratios[augmented, 1] = np.maximum(
                features.ratios[augmented, 1], rng.uniform(0, max_ratio / 2, _BATCH)
            )
            is_word = np.arange(WINDOW) < lengths[batch, None]
            tokens = np.where(
                is_word, np.cumsum(is_word).reshape(is_word.shape) - 1, -1
            )
            trace = recurrent.forward(
                self.network, self._vectors(features)[tokens.T], is_word.T
            )
            d_logits = (recurrent.sigmoid(trace.logits) - labels[batch]) / _BATCH
            gradients, d_inputs = recurrent.backward(self.network, trace, d_logits)

            d_words = d_inputs.swapaxes(0, 1)[is_word]
            d_trigrams = np.repeat(
                d_words[:, _EMBEDDING_DIM:-3] / features.trigram_counts[:, None],
                features.trigram_counts,
                0,
            )
            gradients["word"] = _sum_by_row(
                features.word_rows, d_words[:, :_EMBEDDING_DIM]
            )
            gradients["trigram"] = _sum_by_row(features.trigram_rows, d_trigrams)
            for optimiser in optimisers:
                optimiser.step(gradients, lr_scale)


class _DocumentFrequencies(NamedTuple):
    """Per-label document frequencies of the words and n-grams that occur in positive texts.

    Features are hashed to slots. Eight more hash bits are stored in ``owners`` as a fingerprint to detect
    collisions, which are resolved by majority vote in favour of the most frequent feature.
    """

    owners: np.ndarray
    counts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(
        cls, negatives: list[_TokenizedTexts], positives: list[_TokenizedTexts]
    ) -> Self:
        frequencies = cls(
            np.zeros(1 << _RATIO_BITS, np.uint8),
            np.zeros((2, 1 << _RATIO_BITS), np.int32),
            np.zeros(2, int),
        )
        votes = np.zeros(1 << _RATIO_BITS, np.int32)
        for codes in _hash_codes_by_text(positives):
            slots = codes >> 8
            is_free = votes[codes >> 8] == 0
            frequencies.owners[slots[is_free]] = codes[is_free] & 255
            votes[slots] += np.where(frequencies.owners[slots] == codes & 255, 1, -1)
        for label, batches in enumerate((negatives, positives)):
            for slots in frequencies._slots_by_text(batches):
                # Fancy-indexed addition increments each slot once, even with duplicate indices.
                frequencies.counts[label, slots] += 1
                frequencies.texts[label] += 1

        # If a highly predictive feature explains a text's label, the text is no evidence for its other features.
        # Recount positive texts using only features that are highly predictive or close to the text's best ratio.
        ratios = frequencies.ratios() >> 8
        frequencies.counts[1] = 0
        for slots in frequencies._slots_by_text(positives):
            threshold = min(
                int(ratios[slots].max(initial=0)) - _CLOSE_TO_BEST, _TELLING
            )
            frequencies.counts[1, slots[ratios[slots] >= threshold]] += 1
        return frequencies

    def ratios(self, without: int | None = None) -> np.ndarray:
        """Return each slot's log-count ratio (high byte, in units of 1/16) and fingerprint (low byte).

        If ``without`` is a label, leave one text with that label out of the counts.
        """
        scale = (self.texts.sum() + 2) / (self.texts + 1)
        used_slots = np.flatnonzero(self.counts[1])
        table = self.owners.astype(np.uint16)
        for slots in np.array_split(used_slots, 16):
            counts = np.maximum(
                self.counts[:, slots].T - [without == 0, without == 1], 0
            )
            negative, positive = np.log1p(counts * scale).T
            table[slots] |= (
                np.clip(16 * (positive - negative), 0, 255).astype(np.uint16) << 8
            )
        return table

    def _slots_by_text(self, batches: list[_TokenizedTexts]) -> Iterator[np.ndarray]:
        return (
            (codes >> 8)[self.owners[codes >> 8] == codes & 255]
            for codes in _hash_codes_by_text(batches)
        )


def _hash_codes_by_text(batches: list[_TokenizedTexts]) -> Iterator[np.ndarray]:
    for tokenized in batches:
        ngram_codes = np.stack(
            list(map(_hash_codes, tokenized.grams(_NGRAM_SIZES))), axis=1
        )
        word_codes = _hash_codes(tokenized.hashes)
        starts = tokenized.letter_offsets
        word_lengths = np.diff(tokenized.letter_offsets)
        for tokens in filter(
            len,
            map(np.unique, np.split(tokenized.tokens, tokenized.text_offsets[1:-1])),
        ):
            yield np.append(
                ngram_codes.take(spread(starts[tokens], word_lengths[tokens]), axis=0),
                word_codes[tokens],
            )


def _extract_word_features(
    tokenized: _TokenizedTexts, ratios: np.ndarray
) -> _WordFeatures:
    def look_up_ratios(keys: np.ndarray) -> np.ndarray:
        codes = _hash_codes(keys)
        entries = ratios.take(codes >> 8)
        return (entries >> 8) * (entries.astype(np.uint8) == codes.astype(np.uint8))

    trigrams, *ngrams = tokenized.grams((3, *_NGRAM_SIZES))
    ngram_ratios = np.maximum.reduce(list(map(look_up_ratios, ngrams)))
    word_lengths = np.diff(tokenized.letter_offsets)
    # Average over the word so that a benign word is not flagged for sharing a few characters with an offensive one.
    ratio_features = [
        look_up_ratios(tokenized.hashes),
        np.add.reduceat(ngram_ratios, tokenized.letter_offsets[:-1], dtype=np.int64)
        / word_lengths,
    ]
    embedding_rows = (
        _slots(keys, _EMBEDDING_BITS) for keys in (tokenized.hashes, trigrams)
    )
    return _WordFeatures(
        *embedding_rows,
        word_lengths,
        np.stack(ratio_features, axis=1).astype(np.float32) / 48
    )


def _hash_codes(keys: np.ndarray) -> np.ndarray:
    return _slots(keys, _RATIO_BITS + 8)


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(np.int64)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, column, 1 << _EMBEDDING_BITS) for column in values.T],
        axis=1,
        dtype=np.float32,
    )
