"""Range partitioning: split a sort key into roughly equal ranges that tasks can process independently."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, xxhash64

from matchlens.llm.expressions import let
from matchlens.operators.ordered import search_sorted

# Ranges are hashed to shuffle partitions, so use several per partition to reduce skew.
_RANGES_PER_PARTITION = 4
_SAMPLE_PER_RANGE = 16


def compute_split_points(positions: DataFrame) -> list:
    """Return ascending range boundaries for a single-column DataFrame. They affect load balancing, never results.

    The boundaries come from a deterministic sample whose size depends only on the number of shuffle partitions.
    """
    n_ranges = _RANGES_PER_PARTITION * int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = (
        positions.toDF("position")
        .dropna()
        .orderBy(xxhash64("position"))
        .limit(n_ranges * _SAMPLE_PER_RANGE)
    )
    sorted_sample = sorted(row.position for row in sample.collect())
    return sorted(set(sorted_sample[_SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE]))


def get_range_index(position: Column, splits: list[str] | list[int]) -> Column:
    """Return the zero-based index of the range containing ``position``. Split points are inclusive lower bounds."""
    if not splits:
        return lit(0)
    bounds = from_json(
        lit(json.dumps(splits)),
        "array<string>" if isinstance(splits[0], str) else "array<long>",
    )
    return let(position, lambda value: search_sorted(bounds, value, len(splits)))
