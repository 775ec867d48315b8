"""Tests for results with no exact SQL reference: sketch error bounds and iterative sigma clipping."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from matchlens.jobs.activity import approx_active_players
from matchlens.operators.groups import MAX_GROUP_ROWS_SETTING
from matchlens.plans.reports import raw_events_preview
from matchlens.plans.statistics import clip_baselines
from matchlens.plans.traffic import approx_metric_quantiles
from matchlens.schemas import METRICS
from matchlens.session import session_settings
from matchlens.sources.dataset import read_events
from tests import awkward
from tests.support import (
    assert_rows_close,
    data_dir,
    event,
    events,
    collect_sorted_rows,
    run_sql_in_duckdb,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark, tmp_path) -> str:
    return (
        data_dir("sf0.1")
        if request.param == "sample"
        else awkward.write_input_tables(tmp_path, seed=3)
    )


def test_approx_active_players_is_within_five_percent(spark, folder):
    estimates = collect_sorted_rows(approx_active_players(spark, folder))
    exact_counts = collect_sorted_rows(
        run_sql_in_duckdb("exact_active_players", folder)
    )
    assert [row[0] for row in estimates] == [row[0] for row in exact_counts]
    for estimated_row, exact_row in zip(estimates, exact_counts, strict=True):
        assert estimated_row[1:] == pytest.approx(exact_row[1:], rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, folder):
    sorted_values = defaultdict(list)
    readings = run_sql_in_duckdb("metric_readings", folder).select(
        ["metric", "weapon_id", "metric_value"]
    )
    for metric, weapon, value in zip(
        *readings.sort_by("metric_value").to_pydict().values(), strict=True
    ):
        sorted_values[metric, weapon].append(value)

    estimates = collect_sorted_rows(approx_metric_quantiles(spark, folder))
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(sorted_values, 5)
    for metric, weapon, permille, count, estimate in estimates:
        values = sorted_values[metric, weapon]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        rank_tolerance = 0.001 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= permille / 1000 * count
            <= max_rank + rank_tolerance
        )


def clip(values: list[float]) -> tuple:
    retained, iterations = values, 0
    while iterations < 10:
        mean, stddev = statistics.fmean(retained), statistics.pstdev(retained)
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(values),
        len(retained),
        iterations,
        statistics.fmean(retained),
        statistics.pstdev(retained),
    )


@pytest.mark.parametrize("group_rows", [0, 50, 1000])
def test_sigma_clipping_matches_reference_implementation(spark, group_rows):
    rng = random.Random(1)
    by_weapon = {
        "constant": [0.1] * 30,
        "endless": [rng.random() for _ in range(100)]
        + [100.0**power for power in range(1, 13)],
        "far outlier": [round(rng.gauss(0.3, 0.05), 2) for _ in range(200)] + [1e15],
        "single": [0.4],
        None: [round(rng.expovariate(1), 1) for _ in range(300)],
    }
    null_metrics = dict.fromkeys(METRICS)
    rows = (
        event(**null_metrics) | {"weapon_id": weapon, "accuracy": x}
        for weapon, xs in by_weapon.items()
        for x in xs
    )
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: group_rows}):
        baselines_df = clip_baselines(
            events(spark, *rows, event(weapon_id="never fired", **null_metrics))
        )
    assert_rows_close(
        collect_sorted_rows(baselines_df),
        [("accuracy", weapon, *clip(values)) for weapon, values in by_weapon.items()],
    )


def test_preview_returns_subset_of_stored_rows(spark):
    preview_counts = Counter(
        collect_sorted_rows(raw_events_preview(spark, data_dir("sf0.001")))
    )
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        collect_sorted_rows(read_events(spark, data_dir("sf0.001")))
    )
