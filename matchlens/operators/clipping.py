"""Sigma clipping: compute the mean and standard deviation after iteratively removing outliers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first, lit, sqrt, var_pop

from matchlens.operators.groups import find_oversized_groups
from matchlens.operators.joins import look_up
from matchlens.schemas import to_ddl
from matchlens.sources.folders import IterationCheckpoint

_TOLERANCE = 1e-9
_CLIP_RESULT_SCHEMA = {
    "value_count": "bigint",
    "kept_count": "bigint",
    "rounds": "int",
    "baseline_mean": "double",
    "baseline_sd": "double",
}


def sigma_clip(
    histogram_df: DataFrame, keys: Sequence[str], num_sigmas: float, max_passes: int
) -> DataFrame:
    """Return each group's statistics after clipping, and the number of passes that removed values.

    Each pass removes values more than ``num_sigmas`` population standard deviations from the mean of
    the remaining values. Groups whose histogram fits in one task are clipped in memory. Larger groups
    stay distributed and take one job per pass.
    """
    oversized_df = find_oversized_groups(histogram_df, keys)
    if oversized_df is None:
        return _clip_in_memory(histogram_df, keys, num_sigmas, max_passes)
    small_stats_df = _clip_in_memory(
        look_up(histogram_df, oversized_df, keys, "anti"), keys, num_sigmas, max_passes
    )
    return small_stats_df.unionByName(
        _clip_distributed(
            look_up(histogram_df, oversized_df, keys, "semi"),
            keys,
            num_sigmas,
            max_passes,
        )
    )


def _clip_in_memory(
    histogram_df: DataFrame, keys: Sequence[str], num_sigmas: float, max_passes: int
) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        values = group["value"].to_numpy()
        counts = group["copies"].to_numpy()
        value_count = counts.sum()
        for passes in range(max_passes + 1):
            mean = np.average(values, weights=counts)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=counts))
            is_outlier = np.abs(values - mean) > num_sigmas * stddev + _TOLERANCE
            if passes == max_passes or not is_outlier.any():
                break
            values = values[~is_outlier]
            counts = counts[~is_outlier]
        stats = (value_count, counts.sum(), np.int32(passes), mean, stddev)
        return pa.table(
            [*group.select(keys)[:1].columns, *([stat] for stat in stats)],
            [*keys, *_CLIP_RESULT_SCHEMA],
        )

    return histogram_df.groupBy(*keys).applyInArrow(
        clip_group,
        to_ddl(dict(histogram_df.select(*keys).dtypes) | _CLIP_RESULT_SCHEMA),
    )


def _clip_distributed(
    histogram_df: DataFrame, keys: Sequence[str], num_sigmas: float, max_passes: int
) -> DataFrame:
    """Clip groups across the cluster. Retained values form an interval, so a pass tracks only two bounds per group."""

    def is_outlier(name: str) -> Column:
        return (
            F.abs(col(name) - col("baseline_mean"))
            > num_sigmas * col("baseline_sd") + _TOLERANCE
        )

    has_outliers = is_outlier("least") | is_outlier("greatest")
    is_inlier = col("value").between(col("least"), col("greatest")) & ~is_outlier(
        "value"
    )
    checkpoint = IterationCheckpoint(histogram_df.sparkSession)
    stats_df = checkpoint.advance(
        _histogram_stats(histogram_df, keys).withColumns(
            {"value_count": col("kept_count"), "rounds": lit(0)}
        )
    )
    for _ in range(max_passes):
        unconverged_df = stats_df.filter(has_outliers)
        if unconverged_df.isEmpty():
            break
        inliers_df = (
            look_up(histogram_df, unconverged_df, keys)
            .filter(is_inlier)
            .withColumn("rounds", col("rounds") + 1)
        )
        stats_df = checkpoint.advance(
            stats_df.filter(~has_outliers).unionByName(
                _histogram_stats(inliers_df, keys, "value_count", "rounds")
            )
        )
    return stats_df.select(*keys, *_CLIP_RESULT_SCHEMA)


def _histogram_stats(
    histogram_df: DataFrame, keys: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Compute the count, min, max, mean and population standard deviation of each group's histogram.

    Spark's variance is numerically stable but does not support weights, so values are first grouped by
    frequency. With n observations there are at most sqrt(2n) distinct frequencies.
    """
    size, mean = col("size"), col("mean")
    group_window = Window.partitionBy(*keys)
    return (
        histogram_df.groupBy(*keys, *passthrough_columns, "copies")
        .agg(
            F.sum("copies").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn(
            "baseline_mean",
            F.sum(size * mean).over(group_window) / F.sum(size).over(group_window),
        )
        .withColumn(
            "squares", size * (col("variance") + (mean - col("baseline_mean")) ** 2)
        )
        .groupBy(*keys, *passthrough_columns)
        .agg(
            F.sum(size).alias("kept_count"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            first("baseline_mean").alias("baseline_mean"),
            sqrt(F.sum("squares") / F.sum(size)).alias("baseline_sd"),
        )
    )
