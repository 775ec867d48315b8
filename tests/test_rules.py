"""Tests for the built-in detection rules and table-driven rule sets."""

import pytest

from matchlens.functions.rules import DEFAULT_RULES, Rule
from matchlens.plans.anomalies import detect_anomalies
from matchlens.plans.rule_sets import apply_rule_sets
from matchlens.schemas import DETECTION_RULES_SCHEMA, METRICS
from matchlens.sources.dataset import read_events, read_input
from tests.support import (
    assert_same_rows,
    data_dir,
    event,
    events,
    create_df,
    collect_sorted_rows,
)


def classify(spark, rules=DEFAULT_RULES, **metrics: float | None) -> tuple | None:
    anomalies_df = detect_anomalies(events(spark, event(**metrics)), rules)
    rows = collect_sorted_rows(
        anomalies_df, "anomaly_type", "anomaly_reason", "severity"
    )
    return rows[0] if rows else None


@pytest.mark.parametrize(
    ("metrics", "expected"),
    [
        ({"accuracy": 0.86}, ("aimbot", "accuracy=0.86", "medium")),
        ({"reaction_time_ms": 99}, ("aimbot", "reaction_time=99ms", "medium")),
        ({"movement_speed": 16.0}, ("speedhack", "speed=16.0m/s", "medium")),
        ({"headshot_ratio": 0.61}, ("aimbot", "headshot_ratio=0.61", "medium")),
        ({"view_angle_change": 90.5}, ("aimbot", "view_snap=90.5deg", "medium")),
        (
            {"accuracy": 0.9, "movement_speed": 20.0},
            ("aimbot", "accuracy=0.9", "medium"),
        ),
        (
            {"accuracy": 0.95, "movement_speed": 30.0},
            ("aimbot", "accuracy=0.95", "high"),
        ),
        (
            {"accuracy": 0.9, "movement_speed": 40.0},
            ("aimbot", "accuracy=0.9", "critical"),
        ),
        (
            {"accuracy": None, "movement_speed": 1e7},
            ("speedhack", "speed=1.0E7m/s", "critical"),
        ),
        (
            {"movement_speed": 21.0, "headshot_ratio": 0.9},
            ("speedhack", "speed=21.0m/s", "high"),
        ),
    ],
)
def test_first_violated_rule_determines_anomaly_type_and_reason(
    spark, metrics, expected
):
    assert classify(spark, **metrics) == expected


def test_metrics_equal_to_thresholds_are_not_flagged(spark):
    assert (
        classify(spark, **{rule.metric: rule.threshold for rule in DEFAULT_RULES.rules})
        is None
    )


def test_null_metrics_are_not_flagged(spark):
    assert classify(spark, **dict.fromkeys(METRICS)) is None


def test_thresholds_are_configurable(spark):
    assert classify(spark, DEFAULT_RULES.with_thresholds(movement_speed=4.5)) == (
        "speedhack",
        "speed=5.0m/s",
        "medium",
    )


def test_unknown_metric_or_unsupported_operator_raises():
    with pytest.raises(ValueError, match="luck"):
        DEFAULT_RULES.with_thresholds(luck=1)
    with pytest.raises(ValueError, match="cannot evaluate"):
        Rule("accuracy", ">=", 1, "aimbot")


def test_rule_sets_give_same_results_with_and_without_inlining(spark):
    events_df = read_events(spark, data_dir("sf0.001"))
    rules_df = read_input(spark, data_dir("sf0.001"), "detection_rules")
    assert_same_rows(
        apply_rule_sets(events_df, rules_df, max_inlined=0),
        apply_rule_sets(events_df, rules_df),
    )


def test_invalid_table_rules_are_logged_and_skipped(spark, caplog):
    rules_df = create_df(
        spark,
        DETECTION_RULES_SCHEMA,
        [(7, "trial", 1, "luck", ">", 0.0, "aimbot", True)],
    )
    assert apply_rule_sets(events(spark, event()), rules_df).isEmpty()
    assert "rule 7 of set 'trial' never holds" in caplog.text
