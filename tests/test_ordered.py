"""Operators over ordered groups give the same results whether or not a group is split."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchlens.operators.as_of import join_as_of
from matchlens.operators.groups import MAX_GROUP_ROWS_SETTING
from matchlens.operators.ordered import PRECEDING_FRAME, UNBOUNDED_FRAME, OrderedGroups
from matchlens.operators.quantiles import (
    column_medians,
    histogram,
    percentile,
    with_cumulative_counts,
)
from matchlens.operators.smoothing import with_ewma
from matchlens.session import session_settings
from matchlens.sources.folders import materialise
from tests.support import (
    assert_rows_close,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

SERIES_SCHEMA = {"key": "string", "time": "int", "value": "double"}


@pytest.fixture
def series(spark) -> DataFrame:
    """Return a skewed time series with two hot keys, one of them null, and several small groups."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefghij"], weights=[30, 15, *[1] * 10], k=400)
    return create_df(
        spark,
        SERIES_SCHEMA,
        [(key, time, float(rng.randint(0, 40))) for time, key in enumerate(keys)],
    )


@pytest.fixture
def groups(series, tiny_tasks) -> OrderedGroups:
    fitted = OrderedGroups.fit(series, ["key"], ["time"])
    assert fitted.is_split
    return fitted


def make_reference_window():
    return Window.partitionBy("key").orderBy("time")


def test_hot_keys_are_split_into_bounded_segments(series, groups):
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            groups.label(series).groupBy(*groups.task_keys).count(), "count"
        )
    ]
    assert max(sizes) <= 30
    assert not groups.has_piles


def test_small_groups_are_not_split(series):
    assert not OrderedGroups.fit(series, ["key"], ["time"]).is_split


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, tiny_tasks):
    duplicates_df = create_df(spark, SERIES_SCHEMA, [("hot", 1, 1.0)] * 200)
    assert (
        OrderedGroups.fit(duplicates_df, ["key"], ["time"])
        .gather(duplicates_df)
        .count()
        == 1
    )


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (2, 3), (25, 0)])
def test_sliding_windows_span_segment_boundaries(series, groups, before, after):
    def build_window_columns(window):
        return {"nearby": F.sum("value").over(window.rowsBetween(-before, after))}

    predicate = col("nearby") % 3 > 0
    expected_df = series.withColumns(
        build_window_columns(make_reference_window())
    ).filter(predicate)
    assert_same_rows(
        groups.neighbours(series, build_window_columns, predicate, before, after),
        expected_df,
    )


def test_running_sums_span_segment_boundaries(series, groups):
    total = F.sum("value").over(make_reference_window().rowsBetween(*UNBOUNDED_FRAME))
    expected_df = series.withColumns(
        {"so_far": F.sum("value").over(make_reference_window()), "total": total}
    )
    assert_same_rows(
        groups.running_sums(series, {"so_far": col("value")}, {"total": col("value")}),
        expected_df,
    )


def test_max_of_preceding_rows_spans_segment_boundaries(series, groups):
    expected_df = series.withColumn(
        "record",
        F.max("value").over(make_reference_window().rowsBetween(*PRECEDING_FRAME)),
    )
    assert_same_rows(groups.earlier_maximum(series, "record", "value"), expected_df)


@pytest.mark.parametrize("group_rows", [20, 3000, 100_000])
@pytest.mark.parametrize("alpha", [0.2, 0.95])
def test_ewma_matches_recursive_formula(spark, group_rows, alpha):
    rng = random.Random(2)
    values = {
        "long": [rng.choice((1e12, *[rng.random()] * 500)) for _ in range(7000)],
        "short": [0.5, -0.25],
    }
    rows = [(key, time, x) for key, xs in values.items() for time, x in enumerate(xs)]
    df = materialise(create_df(spark, SERIES_SCHEMA, rows))
    expected = [
        (key, reading_no, ewma)
        for key, xs in values.items()
        for reading_no, ewma in enumerate(
            accumulate(xs, lambda acc, x: alpha * x + (1 - alpha) * acc), 1
        )
    ]
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: group_rows}):
        smoothed_df = with_ewma(
            OrderedGroups.fit(df, ["key"], ["time"]), df, "value", alpha
        )
    assert_rows_close(
        collect_sorted_rows(smoothed_df, "key", "reading_no", "ewma"), expected
    )


def collect_values_by_key(series: DataFrame) -> dict[str | None, list[float]]:
    sorted_values_by_key = defaultdict(list)
    for key, value in collect_sorted_rows(series, "key", "value"):
        sorted_values_by_key[key].append(value)
    return sorted_values_by_key


def test_medians_are_exact_for_large_and_small_groups(series, tiny_tasks):
    expected = [
        (key, statistics.median(values))
        for key, values in collect_values_by_key(series).items()
    ]
    assert collect_sorted_rows(column_medians(series, ["key"], ["value"])) == expected


def test_percentile_uses_nearest_rank(series, tiny_tasks):
    expected = [
        (key, values[-(-95 * len(values) // 100) - 1])
        for key, values in collect_values_by_key(series).items()
    ]
    cumulative_df = with_cumulative_counts(histogram(series, ["key"], "value"), ["key"])
    assert (
        collect_sorted_rows(cumulative_df.groupBy("key").agg(percentile(95)))
        == expected
    )


def test_as_of_join_matches_latest_version_at_or_before_timestamp(spark, tiny_tasks):
    versions_df = create_df(
        spark,
        SERIES_SCHEMA,
        [("a", 1, 9.0), ("a", 5, 2.0), ("a", 5, 3.0), ("a", 9, 4.0), (None, 0, 5.0)],
    )
    left_rows = [
        ("a", 0),
        ("a", 4),
        *[("a", 5)] * 100,
        ("a", None),
        ("b", 5),
        (None, 5),
    ]
    joined_df = join_as_of(
        create_df(spark, {"key": "string", "time": "int"}, left_rows),
        versions_df,
        "key",
        "time",
        "value",
    )
    assert [value for *_, value in collect_sorted_rows(joined_df)] == [
        None,
        9.0,
        *[3.0] * 100,
        None,
        None,
        None,
    ]
