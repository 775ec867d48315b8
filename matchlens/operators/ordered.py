"""Window functions over groups that may be too large for one task.

A plain window sorts each group in a single task, which stalls on a hot key such as the shared guest
account. ``OrderedGroups`` samples the rows, range-partitions only the oversized groups into segments,
runs the window per segment, and then corrects the results at the boundaries. Sampling affects only the
partitioning, never the results, and without an oversized group the plan is a single plain window.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    equal_null,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from matchlens.functions.columns import alias_columns
from matchlens.functions.times import JSON_TIMESTAMP_OPTIONS
from matchlens.operators.groups import max_group_rows
from matchlens.operators.joins import look_up
from matchlens.sources.folders import materialise

SEGMENT = "_segment"
# Spark's sort compares an eight-byte prefix first, which ids like `player_1234` all share, so sort by a hash first.
_SORT_HASH = "_sort_hash"
SEGMENT_COLUMNS = (SEGMENT, _SORT_HASH)

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Bounds the sample, the split points and the broadcast summaries, regardless of input size.
_MAX_SEGMENTS = 16_384
_SAMPLES_PER_SEGMENT = 32
# This many rows take tens of megabytes, which a task can sort several times without spilling.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the ``keys`` columns and sorted ascending by the ``order`` columns.

    ``segment`` is 0 in unsplit groups and increases with the sort order in split ones. ``has_piles`` is true
    if some set of tied rows, such as duplicates of one event, exceeds the segment size. ``tasks`` is the number
    of tasks needed to sort all the rows in memory.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    segment: Column | None = None
    has_piles: bool = False
    tasks: int = 1

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], fan_out: int = 1
    ) -> "OrderedGroups":
        """Find the oversized groups of ``df``, which is read up to twice and should be cheap to scan.

        The result applies to any DataFrame with the key and order columns, such as an aggregate of ``df``.
        Set ``fan_out`` to the number of rows each row is exploded into after ``gather``.
        """
        group_hash = xxhash64(*keys) if keys else lit(0).cast("long")
        sort_key = struct(group_hash.alias("_group"), *order)
        sort_keys_df = df.select(sort_key.alias("position"))
        row_count = sort_keys_df.count()
        unsplit = cls(
            tuple(keys),
            tuple(order),
            tasks=math.ceil(row_count * fan_out / _ROWS_PER_TASK),
        )
        splits = _choose_split_points(
            sort_keys_df,
            row_count,
            math.ceil(max_group_rows(df.sparkSession) / fan_out),
        )
        if not splits:
            return unsplit
        bounds = from_json(
            lit(json.dumps(splits)),
            ArrayType(sort_keys_df.schema[0].dataType),
            JSON_TIMESTAMP_OPTIONS,
        )
        segment = when(
            group_hash.isin({split["_group"] for split in splits}),
            search_sorted(bounds, sort_key, len(splits)) + 1,
        )
        return replace(
            unsplit,
            segment=segment.otherwise(0),
            has_piles=any(a == b for a, b in pairwise(splits)),
        )

    @classmethod
    def fit_numbered(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[Self, DataFrame]:
        """Materialise ``df`` with a unique tie-breaker id and fit on it, so that even identical rows can be split."""
        numbered_df = materialise(
            df.withColumn("_serial", monotonically_increasing_id())
        )
        return cls.fit(numbered_df, keys, [*order, "_serial"]), numbered_df

    @property
    def is_split(self) -> bool:
        """Whether any group is split into segments."""
        return self.segment is not None

    @property
    def task_keys(self) -> tuple[str, ...]:
        """The partition columns that identify a group or segment, available after ``gather`` or ``label``."""
        return (*self.keys, SEGMENT) if self.is_split else self.keys

    def refine(
        self, keys: Sequence[str] = (), order: Sequence[str] = ()
    ) -> "OrderedGroups":
        """Return a copy with the same split points, plus extra low-cardinality keys and extra tie-breakers."""
        return replace(self, keys=(*self.keys, *keys), order=(*self.order, *order))

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``SEGMENT_COLUMNS`` that ``window`` needs."""
        df = self._with_segment(df)
        return (
            df
            if _SORT_HASH in df.columns
            else df.withColumn(_SORT_HASH, F.hash(lit(0), *self.task_keys))
        )

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return the ordered window over a group or segment, optionally also partitioned by ``extra_keys``."""
        return Window.partitionBy(_SORT_HASH, *self.task_keys, *extra_keys).orderBy(
            *self.order
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by ``task_keys`` once, for all downstream aggregations and windows.

        Results must not depend on duplicates: large runs of them cannot be split, so they are deduplicated first.
        Spark would size partitions by compressed bytes, a poor estimate of sort memory, and never use more
        than the session's shuffle partitions. The partition count is therefore derived from the row count.
        """
        df = self._with_segment(df.distinct() if self.has_piles else df)
        if self.tasks <= 1:
            return df.repartition(*self.task_keys)
        return df.repartition(
            max(self.tasks, df.sparkSession.sparkContext.defaultParallelism),
            *self.task_keys,
        )

    def without_ties(self, df: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns. A subsequent window reuses the sort."""
        sort_key = struct(*self.order)
        is_duplicate = equal_null(lag(sort_key).over(self.window()), sort_key)
        return (
            self.label(df)
            .withColumn("_is_repeat", is_duplicate)
            .filter(~col("_is_repeat"))
            .drop("_is_repeat")
        )

    def neighbours(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        keep: Column,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add the window columns returned by ``build_columns``, then filter by ``keep``.

        The columns may look ``before`` rows back and ``after`` rows ahead, and the order must have no
        ties. Rows near a boundary are recomputed in a small window that contains only the ends of the segments.
        """
        window = self.window()
        if not self.is_split:
            return (
                self.label(df)
                .withColumns(build_columns(window))
                .filter(keep)
                .drop(*SEGMENT_COLUMNS)
            )

        def is_near_boundary(head_rows: int, tail_rows: int) -> Column:
            is_near = (row_number().over(window) <= head_rows) | lead(
                SEGMENT, tail_rows
            ).over(window).isNull()
            return (col(SEGMENT) > 0) & is_near

        flags = {
            "_at_cut": is_near_boundary(before, after),
            "_in_reach": is_near_boundary(before + after, before + after),
        }
        windowed_df = materialise(
            self.label(df)
            .withColumns(build_columns(window) | flags)
            .filter(keep | col("_in_reach"))
        )
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        boundary_df = (
            windowed_df.filter("_in_reach")
            .withColumns(build_columns(group_window))
            .filter("_at_cut")
        )
        return (
            windowed_df.filter(~col("_at_cut"))
            .unionByName(boundary_df)
            .filter(keep)
            .drop(*SEGMENT_COLUMNS, *flags)
        )

    def running_sums(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add cumulative ``sums``, including the current row, and group ``totals``. Summed values must not be null."""
        totals = totals or {}
        df, window = self.label(df), self.window()
        summed_df = df.withColumns(
            {
                name: F.sum(value).over(window.rowsBetween(*CUMULATIVE_FRAME))
                for name, value in sums.items()
            }
            | {
                name: F.sum(value).over(window.rowsBetween(*UNBOUNDED_FRAME))
                for name, value in totals.items()
            }
        )
        if not self.is_split:
            return summed_df.drop(*SEGMENT_COLUMNS)

        segments = self.summarise_segments(
            df, {name: F.sum(value) for name, value in {**sums, **totals}.items()}
        )
        summary_window = self.across_segments()
        carry_cols = {
            f"_before_{name}": F.sum(name).over(
                summary_window.rowsBetween(*PRECEDING_FRAME)
            )
            for name in sums
        }
        carry_cols |= {
            f"_whole_{name}": F.sum(name).over(
                summary_window.rowsBetween(*UNBOUNDED_FRAME)
            )
            for name in totals
        }
        corrected_cols = {
            name: col(name) + coalesce(f"_before_{name}", lit(0)) for name in sums
        }
        corrected_cols |= {name: coalesce(f"_whole_{name}", name) for name in totals}
        return (
            self.carry(summed_df, segments, carry_cols)
            .withColumns(corrected_cols)
            .drop(*SEGMENT_COLUMNS, *carry_cols)
        )

    def earlier_maximum(
        self, df: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        """Add ``output_col``, the maximum of ``value_col`` over the preceding rows of the group."""
        df = self.label(df)
        result = df.withColumn(
            output_col,
            F.max(value_col).over(self.window().rowsBetween(*PRECEDING_FRAME)),
        )
        if not self.is_split:
            return result.drop(*SEGMENT_COLUMNS)

        segments = self.summarise_segments(df, {value_col: F.max(value_col)})
        carry_cols = {
            "_before": F.max(value_col).over(
                self.across_segments().rowsBetween(*PRECEDING_FRAME)
            )
        }
        corrected_df = self.carry(result, segments, carry_cols).withColumn(
            output_col, greatest("_before", output_col)
        )
        return corrected_df.drop(*SEGMENT_COLUMNS, *carry_cols)

    def summarise_segments(
        self, segmented_df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row of aggregates for each segment of the split groups."""
        return (
            segmented_df.filter(col(SEGMENT) > 0)
            .groupBy(*self.task_keys)
            .agg(*alias_columns(aggregates))
        )

    def across_segments(self) -> WindowSpec:
        """Return the window over a group's segment summaries."""
        return Window.partitionBy(*self.keys).orderBy(SEGMENT)

    def carry(
        self,
        segmented_df: DataFrame,
        segments: DataFrame,
        carry_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Join segment summary columns onto each segment's rows. ``_MAX_SEGMENTS`` bounds the broadcast size."""
        summaries = segments.select(*self.task_keys, *alias_columns(carry_cols))
        return look_up(segmented_df, broadcast(summaries), self.task_keys, "left")

    def _with_segment(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(SEGMENT, self.segment)
            if self.is_split and SEGMENT not in df.columns
            else df
        )


def _choose_split_points(
    sort_keys_df: DataFrame, row_count: int, max_rows: int
) -> list[dict]:
    """Return ascending split points within oversized groups, about ``max_rows / 2`` rows apart."""
    if row_count <= max_rows:
        return []
    num_segments = min(math.ceil(2 * row_count / max_rows), _MAX_SEGMENTS)
    step = max(1, min(_SAMPLES_PER_SEGMENT, row_count // num_segments))
    sample = sort_keys_df.sample(min(1.0, num_segments * step / row_count), seed=1)
    quantiles = F.filter(
        sort_array(collect_list("position")), lambda _, index: index % step == step - 1
    )
    # JSON lets the split points round-trip as one literal, regardless of the order columns' types.
    splits = json.loads(
        sample.agg(to_json(quantiles, JSON_TIMESTAMP_OPTIONS)).first()[0]
    )
    # A group with fewer than two split points is roughly within the row limit, so it is not split.
    splits_per_group = Counter(split["_group"] for split in splits)
    return [split for split in splits if splits_per_group[split["_group"]] > 1]


def search_sorted(sorted_array: Column, value: Column, length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, offset + stride - 1) <= value, offset + stride
        ).otherwise(offset)

    strides = [1 << power for power in reversed(range(length.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
