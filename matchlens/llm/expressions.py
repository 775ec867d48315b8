"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split a text into words, preserving order. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines a column expression at every use, so a higher-order function would re-evaluate it for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def replicate_rows(df: DataFrame, count_col: str, chunk_size: int = 4096) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Exploding in two stages keeps the arrays small."""
    count = col(count_col)
    chunks = transform(
        indices(ceil(count / chunk_size)),
        lambda i: least(count - i * chunk_size, lit(chunk_size)),
    )
    return (
        df.withColumn(count_col, explode(chunks))
        .withColumn(count_col, explode(indices(count)))
        .drop(count_col)
    )
