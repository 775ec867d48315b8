"""Byte-level BPE encoding and decoding of a corpus.

A small set of words accounts for most of any corpus. Spark counts word frequencies, the most frequent words are
encoded once and compiled into a finite-state transducer, and tasks look words up in the memory-mapped file. All other
words fall back to exact BPE merging, so the lexicon only affects encoding speed, never the resulting token ids.
"""

import os
import uuid
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, length

from matchlens.llm.batches import (
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    apply_sliced_udf,
    apply_text_udf,
    iter_slices,
    spread,
    prepare_udf_text,
)
from matchlens.llm.lexicon import Lexicon
from matchlens.llm.vocabulary import BpeMerger, Vocabulary, PreTokenizer
from matchlens.sources.folders import Folder, materialise, new_scratch_path

# Longer words are excluded from the lexicon, which bounds the data collected to the driver to compile it.
_MAX_ENTRY_LENGTH = 32
# A task aggregates and flushes its partial word counts once it has buffered this many.
_COUNTS_PER_TASK = 1_000_000


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_words(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Pre-tokenize the texts and return each distinct ``word``, as bytes, with its corpus-wide ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(vocabulary)
        partial_counts = []
        for texts in (texts for batch in batches for texts in iter_slices(batch[0])):
            partial_counts.append(pc.value_counts(pre_tokenizer.split(texts)[0]))
            if sum(map(len, partial_counts)) >= _COUNTS_PER_TASK:
                yield from _merge_word_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from _merge_word_counts(partial_counts)

    counts = docs.select(prepare_udf_text(text_column).alias("text")).mapInArrow(
        count_partition, "word binary, count long"
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _merge_word_counts(counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
    by_word = pa.table(pa.chunked_array(counts).flatten(), ["word", "count"]).group_by(
        "word", use_threads=False
    )
    return (
        by_word.aggregate([("count", "sum")])
        .rename_columns(["word", "count"])
        .to_batches()
    )


def _get_most_frequent_words(counts: DataFrame, size: int) -> pa.Array:
    """Return the repeated words above the lowest count cutoff that keeps at most ``size`` words.

    A sort with a limit would send ``size`` rows from every partition to one task, whereas the count histogram is tiny.
    """
    counts = materialise(
        counts.filter((col("count") > 1) & (length("word") <= _MAX_ENTRY_LENGTH))
    )
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(desc("count"))
        .take(size + 1)
    )
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            count
            for (count, _), total in zip(histogram, running_totals, strict=True)
            if total > size
        ),
        0,
    )
    return counts.filter(col("count") > cutoff).toArrow()["word"].combine_chunks()


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[bytes, list[int]]]:
    merger = BpeMerger(vocabulary)
    for batch in iter_slices(words):
        ids, lengths = merger.merge(batch)
        for word, merged in zip(
            batch.to_pylist(),
            list_array(ids, lengths_to_offsets(lengths)).to_pylist(),
            strict=True,
        ):
            yield word, [vocabulary.added[word]] if word in vocabulary.added else merged


def compile_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str | None = None,
    size: int = 150_000,
    text_column: str = "text",
) -> str:
    """Write a lexicon of up to ``size`` frequent words to a new file in a shared folder and return its path."""
    frequent_words = _get_most_frequent_words(
        count_words(docs, vocabulary, text_column), size
    )
    words = pc.unique(
        pa.concat_arrays(
            [frequent_words, pa.array(list(vocabulary.added), frequent_words.type)]
        )
    ).sort()
    output_folder = Folder(
        docs.sparkSession, folder or new_scratch_path(docs.sparkSession, "lexicon")
    )
    file_name = f"{uuid.uuid4().hex}.lexicon"
    output_folder.write(
        file_name, Lexicon.compile(_encode_words(words, vocabulary)).to_bytes()
    )
    return f"{output_folder.absolute()}/{file_name}"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_path: str | None = None,
    text_column: str = "text",
    output_column: str = "token_ids",
    decoded_column: str | None = None,
) -> DataFrame:
    """Add or replace ``output_column`` with the token ids of each full text. Texts are not shuffled.

    The ids match the tokenizers library with no special tokens added; special tokens in the text are still recognised.
    ``lexicon_path`` must come from ``compile_lexicon`` with the same vocabulary; by default a lexicon is compiled from
    ``docs``. Null and empty texts produce an empty array, and duplicate rows are preserved.

    If set, ``decoded_column`` holds the result of ``decode`` on the ids, avoiding a second Python worker per task.
    """
    lexicon_path = lexicon_path or compile_lexicon(
        docs, vocabulary, text_column=text_column
    )
    # Spark distributes the file to every executor, including replacements for lost executors.
    docs.sparkSession.sparkContext.addFile(lexicon_path)
    encoder = _Encoder(vocabulary, lexicon_path.rpartition("/")[2])
    if not decoded_column:
        return docs.withColumn(
            output_column, apply_text_udf(encoder.encode, text_column, "array<int>")
        )
    ids_and_text = apply_text_udf(
        encoder.encode_and_decode, text_column, "struct<ids:array<int>,text:string>"
    )
    columns = {
        output_column: col(output_column).ids,
        decoded_column: col(output_column).text,
    }
    return docs.withColumn(output_column, ids_and_text).withColumns(columns)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_column`` with the text decoded from the token ids, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoded = apply_sliced_udf(
        partial(_decode, vocabulary), coalesce(ids_column, array()), "string"
    )
    return df.withColumn(output_column, decoded)


def _decode(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    token_bytes, token_offsets = flatten_to_bytes(vocabulary.tokens)
    ids = lists.flatten().fill_null(-1).to_numpy()
    lengths = np.where(
        (ids >= 0) & (ids < len(vocabulary.tokens)),
        np.diff(token_offsets).take(ids, mode="clip"),
        0,
    )
    data = token_bytes[spread(token_offsets.take(ids, mode="clip"), lengths)]
    ends = lengths_to_offsets(lengths)[
        lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    ]
    return pa.array(
        [
            text.tobytes().decode(errors="replace")
            for text in np.split(data, ends[1:-1])
        ],
        pa.string(),
    )


class _Encoder:
    """BPE encoder that is serialised with only the vocabulary and lexicon name, and initialised lazily on executors."""

    def __init__(self, vocabulary: Vocabulary, lexicon_name: str):
        self._vocabulary = vocabulary
        self._lexicon_name = lexicon_name

    @cached_property
    def _tools(self) -> tuple[PreTokenizer, Lexicon, BpeMerger]:
        lexicon = Lexicon.memory_map(SparkFiles.get(self._lexicon_name))
        return PreTokenizer(self._vocabulary), lexicon, BpeMerger(self._vocabulary)

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokenizer, lexicon, merger = self._tools
        words, text_offsets = pre_tokenizer.split(texts)
        words = words.dictionary_encode()
        is_known, known_ids, known_counts = lexicon.look_up(words.dictionary)
        merged_ids, merged_counts = merger.merge(words.dictionary.filter(~is_known))

        ids = np.concatenate([known_ids, merged_ids])
        counts = np.concatenate([known_counts, merged_counts])
        positions = (
            np.where(
                is_known, np.cumsum(is_known), len(known_counts) + np.cumsum(~is_known)
            )
            - 1
        )
        positions = positions[words.indices.to_numpy()]
        ordered_ids = ids[
            spread(lengths_to_offsets(counts)[positions], counts[positions])
        ]
        return list_array(
            ordered_ids, lengths_to_offsets(counts[positions])[text_offsets]
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(self._vocabulary, ids)], ["ids", "text"]
        )
