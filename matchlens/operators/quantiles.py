"""Exact order statistics that never hold a large group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    shiftright,
    sort_array,
    when,
)

from matchlens.functions.columns import alias_columns, present
from matchlens.functions.readings import readings
from matchlens.operators.groups import find_oversized_groups
from matchlens.operators.joins import look_up
from matchlens.operators.ordered import OrderedGroups
from matchlens.sources.folders import materialise


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the frequency (``copies``) of each non-null ``value`` per group, materialised for reuse."""
    grouped = df.filter(present(value_col)).groupBy(
        *keys, col(value_col).alias("value")
    )
    return materialise(grouped.agg(count("*").alias("copies")))


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's cumulative count in ascending order (``last_place``) and ``group_size`` to a histogram."""
    frequency = col("copies")
    ordered_groups = OrderedGroups.fit(counts, keys, ["value"])
    return ordered_groups.running_sums(
        counts, {"last_place": frequency}, {"group_size": frequency}
    )


def percentile(percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over the output of ``with_cumulative_counts``."""
    return F.min(
        when(col("last_place") * 100 >= col("group_size") * percent, col("value"))
    )


def medians(counts: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Compute each group's median from its histogram, averaging the two middle values if the count is even."""
    upper_median = F.min(when(col("last_place") * 2 > col("group_size"), col("value")))
    return (
        with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(((percentile(50) + upper_median) / 2).alias(output_col))
    )


def column_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the median of each column per group, for data with many groups, most of them small.

    Groups whose row count fits one task are sorted in memory. Oversized groups use histograms.
    """
    large_groups = find_oversized_groups(df, keys)
    if large_groups is None:
        return _medians_in_memory(df, keys, columns)
    metric_keys = [*keys, "metric"]
    counts = histogram(
        readings(look_up(df, large_groups, keys, "semi"), keys, columns),
        metric_keys,
        "metric_value",
    )
    large_group_medians = (
        medians(counts, metric_keys, "median")
        .groupBy(*keys)
        .pivot("metric", list(columns))
        .max("median")
    )
    return _medians_in_memory(
        look_up(df, large_groups, keys, "anti"), keys, columns
    ).unionByName(large_group_medians)


def _medians_in_memory(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    def array_median(name: str) -> Column:
        size = F.size(name)
        return (get(name, shiftright(size - 1, 1)) + get(name, shiftright(size, 1))) / 2

    sorted_arrays = {
        name: sort_array(collect_list(col(name).cast("double"))) for name in columns
    }
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(sorted_arrays))
        .withColumns({name: array_median(name) for name in columns})
    )
