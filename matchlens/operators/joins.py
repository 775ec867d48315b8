"""Joins that tolerate key skew on the larger side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, equal_null

from matchlens.functions.columns import all_of


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive execution splits a hot key
    across tasks, but only when both sides come directly from a shuffle, which is not the case for a table just
    aggregated by the join keys. Null-safe keys hash differently from plain ones, so here both sides
    always get their own shuffle, and no downstream aggregation relies on its partitioning.
    """
    prefix = "_lookup_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    key_aliases = {key: prefix + key for key in keys}
    join_condition = all_of(
        equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(ids: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint to a materialised table of ids if it has at most ``max_rows`` rows.

    This avoids shuffling the wide side of a join. With more ids, the join shuffles both sides as usual.
    """
    return broadcast(ids) if ids.count() <= max_rows else ids
