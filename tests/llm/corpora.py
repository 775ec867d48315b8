"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlens.llm.queries import CORPUS_TABLES
from matchlens.llm.statements import corpus_statements
from matchlens.sources.dataset import input_path
from tests.support import create_df

DOCS_SCHEMA = {"doc_id": "bigint", "text": "string"}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Just four words here",
    "just FOUR\nwords\there",
    "no\u00a0break\u2003spaces\x1cand\x85such are one word",
    "Ünïcödé İ ß 日本語 😀 \x00 \U0010ffff",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "x" * 70_000,
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a vocabulary of a few thousand words with a skewed frequency distribution."""
    syllables = "ba co de fi gu ha jo ki lu me no pa ré su to".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in (*names, "odd.name")})


def run_reference_sql(
    name: str, data_dir: str | None = None, **tables: DataFrame
) -> pa.Table:
    """Run the named corpus query in DuckDB against the tables in ``data_dir`` or the given DataFrames."""
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES if data_dir else ():
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        for table, df in tables.items():
            connection.register(table, df.toArrow())
        return connection.sql(corpus_statements()[name]).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))
