"""Pipeline that turns raw documents into a tokenised training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages but the last return rows of ``docs`` unmodified, preserving the schema, and empty input
gives empty output. Null and empty texts pass the toxicity and deduplication stages, fail the quality rules, contribute
nothing to the mix and have no tokens. Texts are never truncated, and identical rows are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlens.llm.mixing import assign_cyclic_weights, mix_sources
from matchlens.llm.near_duplicates import drop_near_duplicates
from matchlens.llm.quality import drop_low_quality
from matchlens.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    token_round_trip,
    train_toxicity_model,
)
from matchlens.llm.toxicity import drop_toxic
from matchlens.sources.folders import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality rules."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return token_round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
