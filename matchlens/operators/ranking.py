"""Top-N rows per group.

Spark pushes a limit on ``row_number`` down into each task before the shuffle, so a hot key shuffles only a
few rows per task rather than all of its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with their 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return top_n_per_key(df, keys, order, 1).drop("place")


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ranked by the ``order`` columns descending."""
    return first_row_per_key(df, keys, [desc(name) for name in order])
