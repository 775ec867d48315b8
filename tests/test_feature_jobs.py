"""Tests for the daily feature job and the jobs that refresh and publish features."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException

from matchlens.functions.times import DayRange
from matchlens.jobs.anomalies import rebuild_anomalies
from matchlens.jobs.daily_features import (
    DailyRun,
    backfill_features,
    run_daily_features,
    upsert_features,
)
from matchlens.jobs.feature_store import (
    publish_latest,
    serving_table,
    write_weekly_features,
)
from matchlens.plans.feature_store import features_as_of
from matchlens.plans.features import player_days
from matchlens.schemas import FEATURE_REQUESTS_SCHEMA
from tests.support import (
    DAY,
    assert_rows_close,
    timestamp_at,
    list_data_files,
    event,
    events,
    create_df,
    collect_sorted_rows,
)

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


def store(lakehouse, *rows: dict) -> None:
    lakehouse.raw_events().create().append(events(lakehouse.spark, *rows))
    rebuild_anomalies(lakehouse)


def test_daily_job_aggregates_events_joins_anomalies_and_scores_risk(lakehouse):
    store(
        lakehouse,
        event(0, kills=1, deaths=1),
        event(
            1,
            kills=5,
            deaths=1,
            session_id="s2",
            accuracy=0.9,
            reaction_time_ms=150,
            movement_speed=None,
        ),
        event(
            2, event_id=None, accuracy=None, reaction_time_ms=None, movement_speed=25.0
        ),
        event(3, player_id=None, accuracy=0.99, movement_speed=None),
        event(DAY, accuracy=0.99),
    )
    assert run_daily_features(lakehouse, "2025-03-10") == DailyRun(MONDAY, 2)
    feature_columns = (
        "total_sessions",
        "total_events",
        "kd_ratio",
        "total_anomalies",
        "anomaly_types",
        "risk_score",
    )
    assert_rows_close(
        collect_sorted_rows(
            lakehouse.player_features().read(), "player_id", *feature_columns
        ),
        [
            ("ann", 2, 2, 2.0, 1, ["aimbot", "speedhack"], 0.2 + 0.0 + 0.4 + 0.1),
            (None, 1, 1, None, 0, None, None),
        ],
    )


def test_run_date_defaults_to_yesterday_in_utc(lakehouse):
    store(lakehouse, event(0), event(DAY))
    local_wednesday = datetime(2025, 3, 12, 8, tzinfo=timezone(timedelta(hours=13)))
    assert run_daily_features(lakehouse, clock=lambda: local_wednesday) == DailyRun(
        MONDAY, 1
    )


def test_rerun_overwrites_only_target_partition(lakehouse):
    store(lakehouse, event(0), event(DAY))
    assert backfill_features(lakehouse) == 2
    table = lakehouse.player_features()
    files_before = list_data_files(table.location)

    store(lakehouse, event(1))
    run_daily_features(lakehouse, MONDAY)
    assert run_daily_features(lakehouse, "2025-02-01").rows_written == 0
    assert collect_sorted_rows(table.read(), "feature_date", "total_events") == [
        (MONDAY, 2),
        (TUESDAY, 1),
    ]
    assert list_data_files(table.location) & files_before == {
        name for name in files_before if str(TUESDAY) in name
    }


def test_invalid_date_fails_before_creating_files(lakehouse, tmp_path):
    with pytest.raises(ValueError):
        run_daily_features(lakehouse, "2025-02-30")
    assert not list(tmp_path.iterdir())


def test_integer_overflow_fails_run_and_preserves_existing_partition(lakehouse):
    store(lakehouse, event(0, kills=2**31 - 1))
    run_daily_features(lakehouse, MONDAY)
    store(lakehouse, event(1, kills=1))
    with pytest.raises(PySparkException, match="total_kills does not fit"):
        run_daily_features(lakehouse, MONDAY)
    assert collect_sorted_rows(lakehouse.player_features().read(), "total_kills") == [
        (2**31 - 1,)
    ]


def test_upsert_recomputes_only_affected_rows_and_is_idempotent(spark, lakehouse):
    store(
        lakehouse,
        event(0),
        event(1, player_id="bob"),
        event(2, player_id=None),
        event(DAY),
    )
    backfill_features(lakehouse)
    table = lakehouse.player_features()
    rows_before = collect_sorted_rows(table.read())
    files_before = list_data_files(table.location)

    new_events = (event(3), event(4, player_id=None), event(5, player_id="cy"))
    store(lakehouse, *new_events)
    changes_df = upsert_features(lakehouse, events(spark, *new_events))
    assert collect_sorted_rows(changes_df, "player_id", "change_kind") == [
        ("ann", "updated"),
        ("cy", "inserted"),
        (None, "updated"),
    ]
    upsert_features(lakehouse, events(spark, *new_events))

    totals = collect_sorted_rows(
        table.read(DayRange.of(MONDAY)), "player_id", "total_events"
    )
    assert totals == [("ann", 2), ("bob", 1), ("cy", 1), (None, 2)]
    assert [
        row[:2] for row in collect_sorted_rows(table.read()) if row in rows_before
    ] == [(MONDAY, "bob"), (TUESDAY, "ann")]
    assert list_data_files(table.location) & files_before == {
        name for name in files_before if str(TUESDAY) in name
    }


def test_serving_table_keeps_latest_features_regardless_of_load_order(spark, lakehouse):
    newer_df, older_df = (
        player_days(events(spark, row)) for row in (event(DAY, accuracy=None), event(0))
    )
    for features_df in (newer_df, older_df, newer_df):
        publish_latest(lakehouse, features_df)
    assert collect_sorted_rows(
        serving_table(lakehouse).read(), "feature_date", "avg_accuracy"
    ) == [(TUESDAY, None)]


def test_weekly_features_use_six_day_lookback(lakehouse):
    store(
        lakehouse,
        event(-7 * DAY, session_id="old"),
        event(-6 * DAY, match_id="m2"),
        event(0),
    )
    weekly_df = write_weekly_features(lakehouse, DayRange.of(MONDAY)).read()
    assert collect_sorted_rows(
        weekly_df, "feature_date", "active_days", "total_sessions", "total_matches"
    ) == [(MONDAY, 2, 1, 2)]


def test_point_in_time_lookup_excludes_same_day_and_late_events(spark):
    history_df = events(spark, event(0), event(1, event_received=timestamp_at(DAY / 2)))
    request_times = (
        timestamp_at(DAY / 2 - 1),
        timestamp_at(DAY / 2),
        timestamp_at(7 * DAY),
        timestamp_at(8 * DAY),
    )
    requests_df = create_df(
        spark,
        FEATURE_REQUESTS_SCHEMA,
        [(i, "ann", ts) for i, ts in enumerate(request_times)],
    )
    features_df = features_as_of(requests_df, history_df, "requested_at")
    assert collect_sorted_rows(features_df, "request_id", "total_events") == [
        (0, None),
        (1, 1),
        (2, 1),
        (3, None),
    ]
