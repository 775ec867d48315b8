"""Tests that synthetic skill changes are detected without false positives."""

import pytest

from matchlens.functions.rules import DEFAULT_RULES
from matchlens.plans.skill import find_change_points, rank_tier_outliers
from matchlens.plans.statistics import flag_ewma_breaches
from tests import awkward
from tests.support import (
    assert_same_rows,
    timestamp_at,
    event,
    events,
    collect_sorted_rows,
    run_sql_in_duckdb,
)


def sessions(player_id: str, *accuracies: float | None) -> list[dict]:
    return [
        event(time, player_id=player_id, session_id=f"s{time}", accuracy=x)
        for time, x in enumerate(accuracies)
    ]


def test_change_point_requires_sustained_increase(spark):
    events_df = events(
        spark,
        *sessions("bought", 0.3, 0.3, None, 0.3, 0.7, 0.7),
        *sessions("quit", 0.7, 0.7, 0.3, 0.3),
        *sessions("lucky", 0.3, 0.3, 0.3, 0.45),
        *sessions("spiked", 0.3, 0.3, 0.3, 0.9, 0.3, 0.3),
        *sessions("spiked last", 0.3, 0.3, 0.3, 0.9),
        *sessions("relapsed", 0.3, 0.3, 0.8, 0.8, 0.3),
        *sessions("glitched", 0.3, 0.3, 31.0, 31.0),
    )
    actual = collect_sorted_rows(
        find_change_points(events_df),
        "player_id",
        "session_id",
        "sessions_before",
        "accuracy_after",
    )
    assert actual == [("bought", "s4", 3, pytest.approx(0.7))]


def test_ewma_equal_to_threshold_is_not_flagged(spark):
    thresholds = {rule.metric: rule.threshold for rule in DEFAULT_RULES.rules}
    event_rows = [
        *(event(time, **thresholds) for time in range(30)),
        event(30, **thresholds | {"accuracy": 0.851}),
    ]
    assert collect_sorted_rows(
        flag_ewma_breaches(events(spark, *event_rows)), "metric", "reading_no"
    ) == [("accuracy", 31)]


def test_outliers_use_rank_tier_as_of_event_time(spark, tmp_path):
    accuracies = {f"novice{i}": 0.3 + i / 1000 for i in range(20)} | {
        "promoted": 0.8,
        "elite": 0.8,
    }
    event_rows = [
        row
        for player_id, accuracy in accuracies.items()
        for row in sessions(player_id, accuracy)
    ]
    tiers = [
        *((player_id, -9, "scout") for player_id in accuracies),
        ("elite", 0, "elite"),
        ("promoted", 1, "elite"),
    ]
    changes = [
        (
            i,
            player_id,
            timestamp_at(time),
            timestamp_at(time),
            False,
            None,
            None,
            tier,
            None,
        )
        for i, (player_id, time, tier) in enumerate(tiers)
    ]
    input_dir = awkward.write_input_tables(
        tmp_path, seed=1, raw_events=event_rows, profile_changes=changes
    )
    outliers_df = rank_tier_outliers(spark, input_dir)
    assert_same_rows(outliers_df, run_sql_in_duckdb("rank_tier_outliers", input_dir))
    assert collect_sorted_rows(
        outliers_df, "player_id", "rank_tier", "tier_players"
    ) == [("promoted", "scout", 21)]
