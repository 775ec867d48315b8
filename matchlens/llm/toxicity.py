"""Toxicity scoring with a recurrent network trained on labelled documents.

Spark draws a bounded sample, one task fits the network to it in numpy, and all tasks then score every window of every
document in one pass without a shuffle. The model is described in ``window_model``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from matchlens.llm.batches import apply_text_udf, iter_slices, prepare_udf_text
from matchlens.llm.minhash import MinMaxHash
from matchlens.llm.window_model import WindowModel
from matchlens.sources.folders import materialise

THRESHOLD = 0.3


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 6000,
    bytes_per_label: int = 24 * 2**20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Randomly sample full texts, up to ``rows_per_label`` rows and ``bytes_per_label`` total bytes for each label.

    ``labels.toxic`` is 0 or 1. Other values, including null, and labels with no matching document are ignored. An id
    with multiple labels is toxic if any of them is 1.
    """
    texts = docs.select(
        col(id_column).alias("id"), prepare_udf_text(text_column).alias("text")
    )
    sample_key = xxhash64("id", octet_length("text"), lit(seed))
    valid_labels = labels.select(
        col(id_column).alias("id"), col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    text_sizes = texts.select(
        "id", sample_key.alias("draw"), octet_length("text").alias("size")
    )
    labelled = materialise(
        text_sizes.filter(col("size") <= bytes_per_label)
        .distinct()
        .join(valid_labels, "id")
    )

    label_samples = (
        _take_label_sample(labelled, label, rows_per_label, bytes_per_label)
        for label in (0, 1)
    )
    selected_keys = docs.sparkSession.createDataFrame(pa.concat_tables(label_samples))
    sample = texts.select(sample_key.alias("draw"), "text").join(
        broadcast(selected_keys), "draw"
    )
    return sample.groupBy("draw", "toxic").agg(F.max("text").alias("text"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, seed: int = 0, **sample_options: object
) -> WindowModel:
    """Train a text-only toxicity model on a sample. ``sample_options`` are passed to ``sample_labelled_texts``.

    Near duplicates are removed so that the model does not learn their rare words as toxic. With no toxic examples,
    the model classifies nothing as toxic.
    """
    sample = sample_labelled_texts(docs, labels, seed=seed, **sample_options)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "model": [
                    WindowModel.fit(_deduplicate_examples(batches), seed).to_bytes()
                ]
            }
        )

    model_rows = (
        sample.repartition(1)
        .sortWithinPartitions("toxic", "draw")
        .mapInArrow(fit, "model binary")
        .collect()
    )
    return (
        WindowModel.from_bytes(model_rows[0].model)
        if model_rows
        else WindowModel.fit([], seed)
    )


def toxicity(model: WindowModel, text: Column | str) -> Column:
    """Return the highest toxicity probability over all windows of the text, or 0 if it is null or has no words."""
    return apply_text_udf(model.score, text, "double")


def score_toxicity(
    docs: DataFrame,
    model: WindowModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` to every row, including duplicates, replacing any columns with those names.

    ``predicted`` is 1 if the score is at or above the threshold, and 0 otherwise.
    """
    scored = docs.withColumn("score", toxicity(model, text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: WindowModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(toxicity(model, text_column) < threshold)


def _take_label_sample(
    labelled: DataFrame, label: int, max_rows: int, max_bytes: int
) -> pa.Table:
    candidates = (
        labelled.filter(col("toxic") == label).orderBy("draw").limit(max_rows).toArrow()
    )
    within_budget = candidates["size"].to_numpy().cumsum() <= max_bytes
    return candidates.select(["draw", "toxic"]).filter(within_budget)


def _deduplicate_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(label, texts)`` slices, dropping near duplicates of earlier texts with the same label."""
    hasher = MinMaxHash(bands=16)
    seen = (set(), set())
    for batch in batches:
        for label in (0, 1):
            for texts in iter_slices(
                batch["text"].filter(batch["toxic"].to_numpy() == label)
            ):
                is_new = []
                for buckets in hasher.sketches(texts).field("buckets").to_pylist():
                    is_new.append(seen[label].isdisjoint(buckets))
                    seen[label].update(buckets)
                yield label, texts.filter(is_new)
