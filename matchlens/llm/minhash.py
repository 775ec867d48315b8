"""Min-max hash signatures of word shingles (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity, and the
same holds for the maximum. Keeping both halves the hash evaluations per signature. The estimate remains unbiased, and
has lower variance because the minimum and maximum sample the union without replacement.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from matchlens.llm.batches import (
    count_shingles,
    list_array,
    lengths_to_offsets,
    apply_text_udf,
    splitmix64_finalise,
)

_SKETCH_TYPE = "struct<size:long,digest:binary,buckets:array<long>>"


@dataclass(frozen=True)
class MinMaxHash:
    """LSH signatures of ``bands * rows`` values over shingles of ``width`` words.

    With the defaults, the false negative rate is about 5e-6 at Jaccard similarity 0.75 and about 5e-8 at 0.8.
    """

    width: int = 5
    bands: int = 32
    rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.width, self.bands, self.rows) < 1 or self.bands * self.rows % 2:
            raise ValueError(
                "width, bands and rows must be positive, and bands times rows even"
            )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands

    def sketch(self, text: Column | str) -> Column:
        """Return the ``size``, 128-bit ``digest`` and LSH ``buckets`` (one per band) of a text's shingle set."""
        return apply_text_udf(self.sketches, text, _SKETCH_TYPE)

    def shingle_set(self, text: Column | str) -> Column:
        """Return a text's full shingle set as 64-bit hashes in ascending order."""

        def build_shingle_sets(texts: pa.Array) -> pa.Array:
            shingles, _, offsets = count_shingles(texts, self.width)
            return list_array(shingles.view(np.int64), offsets)

        return apply_text_udf(build_shingle_sets, text, "array<long>")

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``sketch`` for an Arrow array of texts. Texts without words get no buckets."""
        shingles, _, offsets = count_shingles(texts, self.width)
        sizes = np.diff(offsets)
        banded = self.signatures(shingles, offsets[:-1][sizes > 0]).reshape(
            -1, self.bands, self.rows
        )
        buckets = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.rows):
            buckets = splitmix64_finalise(buckets + banded[:, :, row])
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].data)
            for start, end in pairwise(offsets.tolist())
        ]
        bucket_lists = list_array(
            buckets.ravel().view(np.int64), self.bands * lengths_to_offsets(sizes > 0)
        )
        field_arrays = [sizes, pa.array(digests, pa.binary()), bucket_lists]
        return pa.StructArray.from_arrays(field_arrays, ["size", "digest", "buckets"])

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the signature of the set at each offset in ``starts``: the per-permutation minima, then the maxima."""
        n_permutations = self.bands * self.rows // 2
        factors, shifts = np.random.default_rng(self.seed).integers(
            2**32, size=(2, n_permutations), dtype=np.uint32
        )
        hashes = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
        for index in range(n_permutations):
            np.multiply(hashes, factors[index] | 1, out=permuted)
            permuted += shifts[index]
            extrema[:, index] = np.minimum.reduceat(
                permuted, starts
            ), np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * n_permutations, len(starts)).T
