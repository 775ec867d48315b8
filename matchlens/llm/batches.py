"""Vectorised NumPy helpers that process Arrow text batches in bounded slices, with no per-word Python loop."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from matchlens.llm.expressions import null_to_empty

# Intermediate arrays are tens of times larger than their input, so a task processes about this many bytes at a time.
SLICE_SIZE = 2**20
# Per-row overhead, which also caps the number of rows in a slice of empty texts.
_ROW_SIZE = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def prepare_udf_text(text: Column | str) -> Column:
    """Prepare text for a Python UDF by replacing nulls with empty strings and invalid UTF-8 with U+FFFD.

    Also lowers the Arrow batch size unless the session already sets it, because each task would otherwise hold
    several copies of Spark's default 64 MB batch.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(8 * SLICE_SIZE)))
    return make_valid_utf8(null_to_empty(text))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per text. Other columns stay in the JVM."""
    return apply_sliced_udf(func, prepare_udf_text(text), result_type)


def apply_sliced_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a non-null string or array column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but this flag stops Catalyst from inlining the call into every expression that uses it.
    return arrow_udf(apply, result_type).asNondeterministic()(column)


def iter_slices(rows: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or elements each, without splitting a string or list."""
    is_list = pa.types.is_list(rows.type) or pa.types.is_large_list(rows.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(rows).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths + _ROW_SIZE)[:-1] // size, prepend=-1)
    )
    return (
        rows.slice(start, end - start) for start, end in pairwise([*starts, len(rows)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the end offset of the last span."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the strings' offsets into that buffer."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read ``lengths`` bytes (at most eight) from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    hashes = splitmix64_finalise(
        read_uint64(data, starts, lengths) + lengths.astype(np.uint64) * _GOLDEN_RATIO
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_idx = spread(np.ones_like(n_extra_chunks), n_extra_chunks)
    chunk_hashes = splitmix64_finalise(
        read_uint64(
            data, starts[span_idx] + 8 * chunk_idx, lengths[span_idx] - 8 * chunk_idx
        )
    )
    np.add.at(
        hashes,
        span_idx,
        splitmix64_finalise(chunk_hashes + chunk_idx.astype(np.uint64) * _GOLDEN_RATIO),
    )
    return hashes


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of True in a byte mask, split at text boundaries. Return starts, lengths and per-text run offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    inclusive_ends = np.flatnonzero(mask & ~continues_run[1:])
    return starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets)


def count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, their counts, and per-text offsets.

    Words are split on ASCII whitespace, and only A-Z is lower-cased. A text with fewer than ``width`` words yields
    a single shingle of all its words, and a text with no words yields none.
    """
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    starts, lengths, word_offsets = find_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    n_words = np.diff(word_offsets)

    # Zero-pad after each text's words so that no shingle crosses into the next text.
    text_starts = word_offsets[:-1] + width * np.arange(len(texts))
    word_hashes = np.zeros(len(starts) + width * (len(texts) + 1), np.uint64)
    word_hashes[spread(text_starts, n_words)] = hash_spans(data, starts, lengths)
    rolling_hashes = word_hashes[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += word_hashes[shift : shift - width]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = splitmix64_finalise(rolling_hashes[spread(text_starts, n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        shingles[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )
