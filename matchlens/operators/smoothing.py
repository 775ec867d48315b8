"""Exponentially weighted moving averages as window sums, without a per-row loop in Python."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from matchlens.operators.ordered import (
    PRECEDING_FRAME,
    SEGMENT_COLUMNS,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    OrderedGroups,
)

# Too small to affect a double-precision sum, but safely above underflow.
_NEGLIGIBLE_WEIGHT = 1e-200


def with_ewma(
    groups: OrderedGroups, df: DataFrame, value_col: str, alpha: float
) -> DataFrame:
    """Add a 1-based ``reading_no`` and the exponentially weighted moving average ``ewma`` within each group.

    The average starts at the first value and is then updated as alpha*value + (1-alpha)*ewma.
    The recurrence is linear, so each segment of a split group is smoothed from an initial value of zero,
    and the decayed average of the preceding segments is added afterwards.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, unlike {alpha}")
    df = groups.label(df)
    smoothed = _smooth_from_zero(groups, df, value_col, alpha)
    index = col("_index")
    reading_no, initial = index + 1, col("_opening")
    if groups.is_split:
        smoothed = _with_segment_starts(groups, df, smoothed, value_col, alpha)
        reading_no = reading_no + coalesce("_offset", lit(0))
        initial = coalesce("_start", initial)
    adjusted_ewma = col("_from_zero") + initial * F.pow(1 - alpha, index + 1)
    ewma = when(reading_no == 1, col(value_col)).otherwise(adjusted_ewma)
    return smoothed.select(
        *df.drop(*SEGMENT_COLUMNS).columns,
        reading_no.alias("reading_no"),
        ewma.alias("ewma"),
    )


def _decay_horizon(alpha: float) -> int:
    """Return the number of readings after which a value's weight becomes negligible."""
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(1 - alpha))


def _smooth_from_zero(
    groups: OrderedGroups, df: DataFrame, value_col: str, alpha: float
) -> DataFrame:
    """Add the row ``_index``, first value (``_opening``) and zero-initialised EWMA (``_from_zero``) per segment.

    The recurrence unrolls to a running sum of values weighted by powers of 1-alpha. Those powers would
    underflow over a long history, so the sum is computed in blocks, carrying each block's final
    average into the next.
    """
    block_size = _decay_horizon(alpha)
    segment_window = groups.window()
    block_window = groups.window("_block")
    offset = col("_index") % block_size
    weight = F.pow(1 - alpha, block_size - 1 - offset)
    weighted_sum = F.sum(col(value_col) * weight).over(
        block_window.orderBy("_index").rowsBetween(*CUMULATIVE_FRAME)
    )
    final_ewma = when(offset == block_size - 1, col("_of_block"))
    prev_ewma = last(final_ewma, ignorenulls=True).over(
        segment_window.orderBy("_index").rowsBetween(*PRECEDING_FRAME)
    )
    return (
        df.select(
            "*",
            (row_number().over(segment_window).cast("long") - 1).alias("_index"),
            first(value_col)
            .over(segment_window.rowsBetween(*CUMULATIVE_FRAME))
            .alias("_opening"),
        )
        .withColumn("_block", col("_index") - offset)
        .withColumn("_of_block", alpha * weighted_sum / weight)
        .withColumn(
            "_from_zero",
            col("_of_block")
            + coalesce(prev_ewma, lit(0.0)) * F.pow(1 - alpha, offset + 1),
        )
    )


def _with_segment_starts(
    groups: OrderedGroups,
    df: DataFrame,
    smoothed: DataFrame,
    value_col: str,
    alpha: float,
) -> DataFrame:
    """Add the row count (``_offset``) and final EWMA (``_start``) of the group's preceding segments."""

    def apply_decay(value: Column, steps: Column) -> Column:
        return value * F.pow(1 - alpha, steps)

    segment_window = groups.window()
    group_window = groups.across_segments()
    age = count("*").over(
        segment_window.rowsBetween(*UNBOUNDED_FRAME)
    ) - row_number().over(segment_window)
    segment_aggs = {
        "size": count("*"),
        "gain": alpha * F.sum(apply_decay(col(value_col), col("_age"))),
        "opening": max_by(value_col, "_age"),
    }
    running_count = col("reached")
    horizon_window = (
        Window.partitionBy(*groups.keys)
        .orderBy(running_count)
        .rangeBetween(-_decay_horizon(alpha), 0)
    )
    final_ewma = aggregate(
        collect_list(struct("reached", "gain")).over(horizon_window),
        apply_decay(col("origin"), running_count),
        lambda acc, segment: acc
        + apply_decay(segment["gain"], running_count - segment["reached"]),
    )
    segments = (
        groups.summarise_segments(df.withColumn("_age", age), segment_aggs)
        .withColumns(
            {
                "reached": F.sum("size").over(group_window),
                "origin": first("opening").over(group_window),
            }
        )
        .withColumn("closing", final_ewma)
    )
    carry_exprs = {
        "_offset": running_count - col("size"),
        "_start": lag("closing").over(group_window),
    }
    return groups.carry(smoothed, segments, carry_exprs)
