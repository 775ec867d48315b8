"""Tests for analytics queries on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from matchlens.learning.classifiers import SessionClassifier
from matchlens.learning.discovery import compute_session_signals
from matchlens.learning.scoring import MAX_MODELS_SETTING, load_models
from matchlens.queries import find_queries
from matchlens.schemas import SCORING_MODELS_SCHEMA, SESSION_REVIEWS_SCHEMA
from matchlens.session import session_settings
from matchlens.sources.dataset import INPUT_TABLES, input_path
from tests.support import (
    DAY,
    BASE_TIME,
    write_parquet_file,
    assert_rows_close,
    timestamp_at,
    event,
    events,
    create_df,
    collect_sorted_rows,
)

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)
SECONDS_PER_HOUR = 3600


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **rows_by_table: list) -> list[tuple]:
        for table, schema in INPUT_TABLES.items():
            write_parquet_file(
                input_path(tmp_path, table), schema, rows_by_table.get(table, [])
            )
        return collect_sorted_rows(
            find_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def make_review_row(
    session_id: str,
    offset_hours: int,
    is_cheater: bool | None,
    cheat_type: str | None = None,
) -> tuple:
    return (
        offset_hours,
        "ann",
        session_id,
        timestamp_at(offset_hours * SECONDS_PER_HOUR),
        is_cheater,
        cheat_type,
    )


def test_anomaly_daily_trend(answer):
    event_rows = [
        event(0, accuracy=0.99),
        event(1, accuracy=0.99),
        event(2, accuracy=0.86),
        event(3),
    ]
    event_rows += [
        event(DAY, movement_speed=21.0, player_id=player_id)
        for player_id in ("ann", "bob")
    ]
    assert answer("anomaly_daily_trend", raw_events=event_rows) == [
        (MONDAY, "aimbot", "critical", 2, 1),
        (MONDAY, "aimbot", "medium", 1, 1),
        (TUESDAY, "speedhack", "high", 2, 2),
    ]


def test_stale_feature_days(answer):
    late_events = [
        event(n, event_received=timestamp_at(n * DAY), player_id=player_id)
        for n, player_id in enumerate(["ann", "ann", "bob"], 1)
    ]
    assert answer(
        "stale_feature_days", raw_events=[event(0), event(DAY), *late_events]
    ) == [(MONDAY, 2, 2, 1, 3, 0, timestamp_at(3 * DAY))]


def test_conflicting_retries(answer):
    event_rows = [
        event(0),
        event(0, event_received=timestamp_at(9)),
        event(1),
        event(1),
        event(1, accuracy=0.99, team_id=None),
    ]
    assert answer("conflicting_retries", raw_events=event_rows) == [
        ("e1", "ann", 3, 1, ["team_id", "accuracy"])
    ]


def test_untimely_sessions(answer):
    def make_session_events(
        session_id: str, event_times: list[float], arrival_times: list[float]
    ) -> list[dict]:
        return [
            event(time, session_id=session_id, event_received=timestamp_at(arrival))
            for time, arrival in zip(event_times, arrival_times, strict=True)
        ]

    epoch_offset = -BASE_TIME.timestamp()
    event_rows = [
        *make_session_events(
            "ahead", [SECONDS_PER_HOUR, SECONDS_PER_HOUR + 60], [0, 60]
        ),
        *make_session_events(
            "behind", [0, 60], [SECONDS_PER_HOUR, SECONDS_PER_HOUR + 60]
        ),
        *make_session_events("fine", [0, 60, 120], [0, 60, SECONDS_PER_HOUR]),
        *make_session_events("held", [0, 60], [SECONDS_PER_HOUR, SECONDS_PER_HOUR]),
        *make_session_events("in 1970", [epoch_offset, epoch_offset + 60], [0, 0]),
        *make_session_events("single", [0], [SECONDS_PER_HOUR]),
    ]
    assert answer(
        "untimely_sessions", "session_id", "cause", raw_events=event_rows
    ) == [
        ("ahead", "clock_ahead"),
        ("behind", "clock_behind"),
        ("held", "late_upload"),
        ("in 1970", "clock_behind"),
        ("single", "unknown"),
    ]


def test_topic_partition_load(answer):
    message_rows = [
        (n, 0, timestamp_at(n), key, b"xy")
        for n, key in enumerate([b"ann", b"ann", b"bob", None, None, None])
    ]
    expected = [(MONDAY, 0, 6, 12, 2, 1 / 3), (MONDAY, 1, 1, 0, 0, None)]
    assert_rows_close(
        answer(
            "topic_partition_load",
            telemetry_messages=[*message_rows, (0, 1, timestamp_at(0), None, None)],
        ),
        expected,
    )


def test_verdict_reversals(answer):
    reviews = [
        make_review_row(session_id, 0, True, "aimbot") for session_id in "abc"
    ] + [make_review_row("d", 0, None), make_review_row("d", 1, False)]
    reviews += [
        make_review_row("a", 6, False),
        make_review_row("b", 2, True),
        make_review_row("c", 3, None),
    ]
    assert answer("verdict_reversals", session_reviews=reviews) == [
        (False, None, 1, 0, 0, None, None),
        (True, "aimbot", 3, 2, 1, 6.0, 0.5),
    ]


def test_feature_training_set(answer):
    event_rows = [
        event(0, accuracy=0.4),
        event(1, event_received=timestamp_at(3 * DAY)),
        event(DAY, session_id="s2", accuracy=0.9),
    ]
    reviews = [make_review_row("s1", 99, False), make_review_row("s2", 99, True)]
    columns = (
        "session_id",
        "is_cheater",
        "feature_date",
        "total_events",
        "avg_accuracy",
    )
    assert answer(
        "feature_training_set", *columns, raw_events=event_rows, session_reviews=reviews
    ) == [
        ("s1", False, None, None, None),
        ("s2", True, MONDAY, 1, 0.4),
    ]


def test_model_backtest(answer):
    labels_by_accuracy = {0.9: True, 0.7: False, 0.4: True, 0.2: False, 0.1: False}
    actual = answer(
        "model_backtest",
        raw_events=[
            event(session_id=str(accuracy), accuracy=accuracy)
            for accuracy in labels_by_accuracy
        ],
        session_reviews=[
            make_review_row(str(accuracy), 1, is_cheater)
            for accuracy, is_cheater in labels_by_accuracy.items()
        ],
        scoring_models=[
            (7, None, 0.0, 0.5, [{"metric": "accuracy", "center": 0.5, "weight": 4.0}])
        ],
    )
    assert_rows_close(actual, [(7, 1, 1, 1, 2, 0.5, 0.5, 5 / 6)])


def test_feature_drift(answer):
    event_rows = [
        event(0, player_id=player_id, movement_speed=20.0) for player_id in "abcd"
    ]
    event_rows += [
        event(
            DAY,
            player_id=player_id,
            movement_speed=50.0,
            accuracy=0.3 + (player_id == "a") / 4,
        )
        for player_id in "abcd"
    ]
    drift_rows = answer(
        "feature_drift",
        "feature_date",
        "feature",
        "shifted_share",
        raw_events=event_rows,
    )
    assert [row[2] for row in drift_rows[:5]] == [None] * 5
    assert [row[1:] for row in drift_rows[5:] if row[2]] == [
        ("avg_accuracy", 0.25),
        ("avg_movement_speed", 1.0),
    ]


def test_review_backlog(answer):
    event_rows = [
        event(n, session_id=session_id, event_received=timestamp_at(0), accuracy=0.99)
        for n, session_id in enumerate("abcddd")
    ]
    reviews = [
        make_review_row("a", 2, True),
        make_review_row("b", 4, False),
        make_review_row("c", 1, None),
    ]
    assert answer(
        "review_backlog", raw_events=[*event_rows, event(9)], session_reviews=reviews
    ) == [(MONDAY, 4, 1, 1, 2, 1, 3.0)]


def test_cheat_prevalence(answer):
    event_rows = [
        event(session_id=session_id, accuracy=0.99 if session_id in "ab" else 0.3)
        for session_id in "abcdefghij"
    ]
    reviews = [
        make_review_row("a", 1, True),
        make_review_row("b", 1, True),
        make_review_row("c", 1, True),
        make_review_row("d", 1, False),
    ]
    actual = answer(
        "cheat_prevalence",
        raw_events=[*event_rows, event(DAY)],
        session_reviews=reviews,
    )
    assert_rows_close(
        actual,
        [
            (MONDAY, 10, 4, 3, 0.2 + 0.8 / 2, 0.8 * (0.25 / 2) ** 0.5),
            (TUESDAY, 1, 0, 0, None, None),
        ],
    )


def test_map_heatmap(answer):
    positions = [
        (-0.1, {"accuracy": 0.99}),
        (0.0, {"is_alive": False}),
        (9.9, {"accuracy": 0.99}),
        (20.0, {}),
        (2e9, {}),
    ]
    event_rows = [
        event(position_x=x, position_y=5.0, **overrides) for x, overrides in positions
    ]
    expected = [
        (-1, 0, 1, 0, 1, 3, 1, 2 / 3, 4 / 3),
        (0, 0, 2, 1, 1, 3, 1, 2 / 3, 4 / 3),
        (2, 0, 1, 0, 0, 1, 0, 0, 0),
    ]
    assert_rows_close(answer("map_heatmap", raw_events=event_rows), expected)


def test_session_signals_include_short_sessions_with_null_stddev(spark):
    events_df = events(
        spark, *map(event, range(8)), *(event(n, session_id="short") for n in range(2))
    )
    signals_df = compute_session_signals(
        events_df, create_df(spark, SESSION_REVIEWS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        signals_df, "session_id", "avg_movement_speed", "sd_accuracy"
    ) == [("s1", 5, 0), ("short", 5, None)]


def test_training_with_too_many_labels_raises(spark, tmp_path):
    sessions_df = create_df(
        spark,
        {"label": "string", "split": "string"},
        [(str(n), "train") for n in range(101)],
    )
    with pytest.raises(ValueError, match="more than 100 labels"):
        SessionClassifier.train(sessions_df, str(tmp_path))


def test_model_limit_is_configurable(spark):
    models_df = create_df(
        spark, SCORING_MODELS_SCHEMA, [(n, None, 0.0, 0.5, []) for n in range(1001)]
    )
    with pytest.raises(ValueError, match=MAX_MODELS_SETTING):
        load_models(models_df)
    with session_settings(spark, {MAX_MODELS_SETTING: 2000}):
        assert len(load_models(models_df)) == 1001
