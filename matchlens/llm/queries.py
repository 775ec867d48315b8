"""Built-in corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from matchlens.llm import bpe
from matchlens.llm.extraction import extract_text
from matchlens.llm.mixing import assign_cyclic_weights, plan_mix
from matchlens.llm.near_duplicates import group_near_duplicates
from matchlens.llm.quality import BASE_POLICY, apply_policy, write_quality_metrics
from matchlens.llm.toxicity import fit_toxicity, score_toxicity
from matchlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from matchlens.llm.vocabulary import Vocabulary
from matchlens.llm.window_model import WindowModel
from matchlens.sources.dataset import input_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Each rule is (host, path, action).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``CORPUS_TABLES`` with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(input_path(data_dir, name))


def default_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used by the built-in queries and the pipeline."""
    return Vocabulary.load(bpe.get_tokenizer_path(TOKENIZER))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> WindowModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def token_round_trip(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, SHA-256 digests of its token ids and decoded text, and the ids."""
    return bpe.encode(
        docs.select("doc_id", "text"), default_vocabulary(), decoded_column="decoded"
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the rule applied to it, and whether it is allowed or blocked."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy, and whether it passes the prose policy."""
    metrics_df = write_quality_metrics(read_corpus_table(spark, data_dir, "documents"))
    results = apply_policy(metrics_df).withColumn(
        "base_failed", ~BASE_POLICY.keeps(col("failed_bits"))
    )
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading, *(name for name in results.columns if name not in leading)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return token_round_trip(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    extracted = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a weighted mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
