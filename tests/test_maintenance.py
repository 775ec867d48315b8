"""Tests for table maintenance jobs: rebuilds, replay, compaction, retention and erasure."""

import re
from datetime import date
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from matchlens.functions.rules import DEFAULT_RULES
from matchlens.jobs.anomalies import audit_anomalies, rebuild_anomalies
from matchlens.jobs.catalog import load_tables
from matchlens.jobs.drills import maintenance_window_run
from matchlens.jobs.feature_store import publish_features, serving_table, weekly_table
from matchlens.jobs.maintenance import (
    DayCompactionStats,
    ReplayReport,
    compact_raw_events,
    decode_replay,
    erase_players,
    merge_replay,
    run_maintenance,
)
from matchlens.jobs.profiles import history_table, merge_profile_changes
from matchlens.jobs.retention import expire_events
from matchlens.learning.scoring import write_daily_scores
from matchlens.schemas import (
    MESSAGES_SCHEMA,
    PROFILE_CHANGES_SCHEMA,
    RAW_EVENTS_SCHEMA,
    SCORING_MODELS_SCHEMA,
    SESSION_REVIEWS_SCHEMA,
)
from matchlens.session import session_settings
from matchlens.sources.dataset import input_path
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.parquet import ParquetTable
from tests.support import (
    DAY,
    write_parquet_file,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    event,
    events,
    create_df,
    make_message_rows,
    messages,
    payload,
    collect_sorted_rows,
)

BOB_DELETION_ROWS = [
    {
        "change_id": 1,
        "player_id": "bob",
        "changed_at": timestamp_at(0),
        "received_at": timestamp_at(0),
        "is_deleted": True,
    }
]


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent Parquet write and collect."""
    plans, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def record_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    def record_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    monkeypatch.setattr(df_class, "collect", record_collect)
    return plans


def count_raw_event_scans(plans: list[str]) -> int:
    return len(re.findall(r"FileScan parquet \S+\.raw_events\[", "".join(plans)))


def test_rebuild_clears_partitions_with_no_remaining_anomalies(spark, lakehouse):
    load_tables(
        lakehouse,
        events(
            spark,
            event(0, accuracy=0.9),
            event(1, event_time=None, accuracy=0.9),
            event(DAY),
        ),
    )
    updated_rules = DEFAULT_RULES.with_thresholds(accuracy=0.95, movement_speed=5.5)
    lakehouse.raw_events().append(events(spark, event(DAY + 1, movement_speed=6.0)))
    expected_drift = [
        (date(2025, 3, 10), 0, 1),
        (date(2025, 3, 11), 1, 0),
        (None, 0, 1),
    ]
    assert (
        collect_sorted_rows(audit_anomalies(lakehouse, updated_rules)) == expected_drift
    )

    assert rebuild_anomalies(lakehouse, updated_rules) == 1
    assert collect_sorted_rows(
        lakehouse.anomaly_events().attach().read(), "anomaly_reason"
    ) == [("speed=6.0m/s",)]
    assert audit_anomalies(lakehouse, updated_rules).isEmpty()


def test_reloading_partition_removes_stale_anomalies(spark, lakehouse):
    load_tables(lakehouse, events(spark, event(0, accuracy=0.9)))
    load_tables(lakehouse, events(spark, event(0)))
    assert lakehouse.anomaly_events().read().isEmpty()


def test_replay_inserts_first_occurrence_of_each_missing_event(spark, lakehouse):
    lakehouse.raw_events().create().append(events(spark, event(0)))
    sent_events = (
        event(DAY, event_id="e0"),
        event(1, kills=1),
        event(1, kills=2),
        event(2, event_id=None),
    )
    replay_df = decode_replay(messages(spark, *map(payload, sent_events)))

    assert merge_replay(lakehouse, replay_df) == ReplayReport(
        inserted=1, repeated=1, already_stored=1, skipped=1
    )
    assert merge_replay(lakehouse, replay_df) == ReplayReport(
        inserted=0, repeated=0, already_stored=3, skipped=1
    )
    stored_events = collect_sorted_rows(
        lakehouse.raw_events().read(), "event_id", "event_time", "kills"
    )
    assert stored_events == [("e0", timestamp_at(0), None), ("e1", timestamp_at(1), 1)]


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_replay_counts_each_message_once_with_null_and_duplicate_ids(
    spark, lakehouse, broadcast_limit
):
    stored_events = [
        event(0),
        event(0),
        event(DAY, event_id="e0"),
        *[event(1, event_id=None)] * 2,
    ]
    sent_events = [
        event(0),
        event(0),
        event(1, event_id=None),
        *[event(2, event_id="")] * 2,
        event(3, event_id="E0"),
    ]
    table = lakehouse.raw_events().create()
    # The malformed messages are synthetic test data.
    replay_df = decode_replay(
        messages(spark, *map(payload, sent_events), "not json", None)
    )

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert merge_replay(
            lakehouse, decode_replay(messages(spark, None))
        ) == ReplayReport(0, 0, 0, skipped=1)
        table.append(events(spark, *stored_events))
        assert merge_replay(lakehouse, decode_replay(messages(spark))) == ReplayReport(
            0, 0, 0, 0
        )
        assert merge_replay(lakehouse, replay_df) == ReplayReport(
            inserted=2, repeated=1, already_stored=2, skipped=3
        )
    assert collect_sorted_rows(table.read(), "event_id") == [
        ("",),
        ("E0",),
        *[("e0",)] * 3,
        *[(None,)] * 2,
    ]


def test_replay_report_requires_no_extra_scans(spark, lakehouse, plans_run):
    replay_df = decode_replay(
        messages(spark, payload(event(0)), payload(event(0)), None)
    )
    plans_run.clear()
    assert merge_replay(lakehouse, replay_df) == ReplayReport(
        inserted=1, repeated=1, already_stored=0, skipped=1
    )
    assert merge_replay(lakehouse, replay_df) == ReplayReport(
        inserted=0, repeated=0, already_stored=2, skipped=1
    )
    # Both merges scan for missing IDs; only the first appends events.
    assert (
        sum("FileScan" in plan for plan in plans_run) == 3
        and count_raw_event_scans(plans_run) == 2
    )


def test_compaction_deduplicates_across_partitions_and_leaves_one_file_each(
    spark, lakehouse
):
    table = lakehouse.raw_events().create()
    null_id_event = event(1, event_id=None)
    table.append(
        events(spark, event(0), null_id_event, {"event_received": timestamp_at(0)})
    )
    table.append(events(spark, null_id_event, event(DAY, event_id="e0")))

    report = compact_raw_events(lakehouse)
    assert report == {
        "2025-03-10": DayCompactionStats(3, 0),
        "2025-03-11": DayCompactionStats(0, 1),
        None: DayCompactionStats(0, 1),
    }
    compacted_files = list_data_files(table.location)
    assert len(compacted_files) == 1
    assert compact_raw_events(lakehouse) == {"2025-03-10": DayCompactionStats(3, 0)}
    assert list_data_files(table.location) == compacted_files


def test_compaction_report_does_not_rescan_table(spark, lakehouse, plans_run):
    assert compact_raw_events(lakehouse) == {}
    retained_rows = [
        event(0),
        event(DAY),
        event(1, event_time=None),
        *[event(2, event_id=None)] * 2,
    ]
    dropped_rows = [
        event(0),
        event(2 * DAY, event_id="e0"),
        *[{"event_received": timestamp_at(0)}] * 2,
    ]
    table = lakehouse.raw_events()
    table.append(events(spark, *retained_rows, *dropped_rows))
    plans_run.clear()

    assert compact_raw_events(lakehouse) == {
        "2025-03-10": DayCompactionStats(3, 1),
        "2025-03-11": DayCompactionStats(1, 0),
        "2025-03-12": DayCompactionStats(0, 1),
        None: DayCompactionStats(1, 2),
    }
    # One scan each for event IDs, rows with duplicate IDs, blank rows in the null partition, and rewritten partitions.
    assert count_raw_event_scans(plans_run) == 4
    assert sum("PushedAggregation: [COUNT(*)]" in plan for plan in plans_run) == 1
    assert_same_rows(table.read(), events(spark, *retained_rows))


def test_compaction_merges_small_files_and_skips_unfragmented_partitions(
    spark, lakehouse
):
    table = lakehouse.raw_events().create()
    table.append(events(spark, event(0), event(DAY)))
    table.append(events(spark, event(1)))
    untouched_files = {
        name for name in list_data_files(table.location) if "2025-03-11" in name
    }
    assert compact_raw_events(lakehouse) == {
        "2025-03-10": DayCompactionStats(2, 0),
        "2025-03-11": DayCompactionStats(1, 0),
    }
    assert len(
        list_data_files(table.location) - untouched_files
    ) == 1 and untouched_files < list_data_files(table.location)


def test_multi_file_partition_from_single_write_is_not_fragmented(spark, lakehouse):
    table = lakehouse.raw_events().create()
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        table.append(events(spark, event(0), event(1)))
    assert len(list_data_files(table.location)) == 2 and not table.fragmented()


def test_compaction_and_erasure_merge_files_without_shuffling_the_table(
    spark, monkeypatch
):
    rows = [event(day * DAY + n, player_id=f"p{n}") for n in range(8) for day in (0, 1)]
    plans_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        plans_by_path.setdefault(path, []).append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lakehouse = Lakehouse.holding(
            events(spark, *rows, rows[0]).repartitionByRange(8, "player_id")
        )
        table = lakehouse.raw_events()
        assert compact_raw_events(lakehouse) == {
            "2025-03-10": DayCompactionStats(8, 1),
            "2025-03-11": DayCompactionStats(8, 0),
        }
        files = list_data_files(table.location)
        erase_players(lakehouse, create_df(spark, {"player_id": "string"}, [("p0",)]))

    write_plans = [
        plan
        for path, plans in plans_by_path.items()
        if path.startswith(table.location)
        for plan in plans
    ]
    assert len(write_plans) == 5 and not any(
        "Exchange hashpartitioning" in plan for plan in write_plans
    )
    task_ids = {Path(name).name.split("-")[1] for name in files}
    assert len(files) == len(task_ids) == 2
    assert_same_rows(table.read(), events(spark, *rows[2:]))


def test_next_job_completes_compaction_after_failed_partition_swap(
    spark, lakehouse, monkeypatch
):
    table = lakehouse.raw_events().create()
    rows = [event(0), event(1, event_time=None)]
    table.append(events(spark, *rows, *rows))

    def clear_partitions_and_fail(*_):
        table.clear(table.partitions())
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "replace", clear_partitions_and_fail)
        compact_raw_events(lakehouse)
    assert_same_rows(table.create().read(), events(spark, *rows))


@pytest.mark.parametrize("stop_in", [None, "append", "rewrite", "replace"])
def test_expiry_leaves_every_row_in_exactly_one_table(
    spark, lakehouse, monkeypatch, stop_in
):
    on_hold_rows = [event(0, match_id=None), event(1, player_id="bob", match_id="m2")]
    recent_rows = [
        event(9 * DAY, match_id="m2"),
        event(DAY, player_id="bob", event_received=timestamp_at(3 * DAY)),
    ]
    expired_rows = [
        *[event(2, player_id="bob")] * 2,
        event(3, player_id=None, match_id=None, event_time=None),
    ]
    raw_table = lakehouse.raw_events().create()
    raw_table.append(events(spark, *on_hold_rows, *recent_rows, *expired_rows))
    untouched_files = {
        name
        for name in list_data_files(raw_table.location)
        if "2025-03-11" in name or "2025-03-19" in name
    }
    reviews_df = create_df(
        spark, SESSION_REVIEWS_SCHEMA, [(1, "ann", "s1", timestamp_at(0), True, None)]
    )

    if stop_in:
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(ParquetTable, stop_in, None)
            expire_events(lakehouse, reviews_df, 7, timestamp_at(10 * DAY))
    else:
        assert expire_events(lakehouse, reviews_df, 7, timestamp_at(10 * DAY)) == 3
    assert expire_events(lakehouse, reviews_df, 7, timestamp_at(10 * DAY)) == 0
    assert_same_rows(raw_table.read(), events(spark, *on_hold_rows, *recent_rows))
    assert_same_rows(lakehouse.archived_events().read(), events(spark, *expired_rows))
    assert untouched_files < list_data_files(raw_table.location)


def test_erasure_purges_files_and_skips_unaffected_partitions(spark, lakehouse):
    rows = (
        event(0, accuracy=0.99),
        event(1, player_id=None),
        event(DAY),
        event(2 * DAY, player_id="Ann"),
    )
    load_tables(lakehouse, events(spark, *rows))
    lakehouse.archived_events().create().append(events(spark, event(-DAY)))
    raw_table = lakehouse.raw_events()
    files_before = list_data_files(raw_table.location)
    players_df = create_df(spark, {"player_id": "string"}, [("ann",), (None,)])

    assert (
        sum(
            removed
            for (removed,) in collect_sorted_rows(
                erase_players(lakehouse, players_df), "rows_removed"
            )
        )
        == 6
    )
    assert list_data_files(raw_table.location) & files_before == {
        name for name in files_before if "2025-03-12" in name
    }
    assert set(
        ds.dataset(lakehouse.root).to_table(["player_id"])["player_id"].to_pylist()
    ) == {"Ann", None}
    assert erase_players(lakehouse, players_df).filter("rows_removed > 0").isEmpty()


def test_erasure_removes_player_from_feature_and_score_tables(spark, lakehouse):
    load_tables(
        lakehouse, events(spark, event(0), event(DAY), event(1, player_id="bob"))
    )
    publish_features(lakehouse)
    scores_table = write_daily_scores(
        lakehouse, create_df(spark, SCORING_MODELS_SCHEMA, [(1, None, 0.0, 0.5, [])])
    )

    report_df = erase_players(
        lakehouse, create_df(spark, {"player_id": "string"}, [("ann",)])
    )
    assert collect_sorted_rows(
        report_df.filter("table_name = 'player_features_latest'")
    ) == [("player_features_latest", None, 1, 1)]
    for table in (weekly_table(lakehouse), serving_table(lakehouse), scores_table):
        assert collect_sorted_rows(table.read(), "player_id") == [("bob",)]
        assert ds.dataset(table.location).to_table(["player_id"])[
            "player_id"
        ].to_pylist() == ["bob"]


def test_maintenance_rewrites_each_partition_once(spark, lakehouse, monkeypatch):
    retained_rows = [
        event(0),
        event(1, player_id=None),
        *[event(2, event_id=None)] * 2,
        event(DAY),
        event(2 * DAY),
    ]
    erased_rows = [
        event(seconds, player_id="bob")
        for seconds in (3, DAY + 3, 2 * DAY + 3, 3 * DAY)
    ]
    null_time_rows = [
        event(4, player_id="bob", event_id=None, event_time=None),
        {"event_received": timestamp_at(0)},
    ]
    later_duplicates = [
        event(5, event_id="e0", player_id="bob"),
        event(6, event_id="e3"),
    ]
    table = lakehouse.raw_events().create()
    table.append(
        events(
            spark, *retained_rows[:-1], *erased_rows, *null_time_rows, *later_duplicates
        )
    )
    table.append(events(spark, retained_rows[-1]))
    rewritten_partitions = []
    original_rewrite = ParquetTable.rewrite

    def record_rewrite(self, df, partitions):
        rewritten_partitions.extend(partitions)
        return original_rewrite(self, df, partitions)

    monkeypatch.setattr(ParquetTable, "rewrite", record_rewrite)
    run_maintenance(
        lakehouse, create_df(spark, PROFILE_CHANGES_SCHEMA, BOB_DELETION_ROWS)
    )
    assert_same_rows(table.read(), events(spark, *retained_rows))
    assert sorted(rewritten_partitions, key=str) == [
        "2025-03-10",
        "2025-03-11",
        "2025-03-12",
        "2025-03-13",
        None,
    ]


def test_maintenance_leaves_empty_tables_empty(spark, lakehouse):
    run_maintenance(lakehouse, create_df(spark, PROFILE_CHANGES_SCHEMA, []))
    assert all(table.read().isEmpty() for table in lakehouse.core_tables())


def test_maintenance_retry_after_failed_swap_does_not_restore_erased_events(
    spark, lakehouse, monkeypatch
):
    table = lakehouse.raw_events().create()
    changes_df = create_df(spark, PROFILE_CHANGES_SCHEMA, BOB_DELETION_ROWS)
    table.append(
        events(
            spark,
            event(0),
            event(1, player_id="bob"),
            event(DAY, event_id="e1", player_id=None),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ParquetTable, "replace", None)
        run_maintenance(lakehouse, changes_df)
    run_maintenance(lakehouse, changes_df)
    assert_same_rows(table.read(), events(spark, event(0)))


def test_maintenance_drill_shares_scans_with_maintenance_job(
    spark, tmp_path, plans_run
):
    message_rows = make_message_rows(map(payload, [event(0), event(2)]))
    message_rows[1]["broker_time"] = timestamp_at(7 * DAY)
    write_parquet_file(
        input_path(tmp_path, "raw_events"),
        RAW_EVENTS_SCHEMA,
        [event(0), event(1, player_id="bob"), event(2)],
    )
    write_parquet_file(
        input_path(tmp_path, "telemetry_messages"), MESSAGES_SCHEMA, message_rows
    )
    write_parquet_file(
        input_path(tmp_path, "profile_changes"),
        PROFILE_CHANGES_SCHEMA,
        BOB_DELETION_ROWS,
    )

    counts_df = maintenance_window_run(spark, str(tmp_path))
    assert collect_sorted_rows(
        counts_df, "stage", "raw_rows", "event_ids", "erased_player_rows"
    ) == [
        ("maintained", 2, 2, 0),
        ("resumed", 3, 2, 0),
        ("stopped", 4, 3, 1),
    ]
    assert sum("is_deleted" in plan for plan in plans_run) == 1
    # Two duplicate ID checks, three counts, three compaction scans and two anomaly rebuilds.
    assert count_raw_event_scans(plans_run) == 10


def test_late_profile_change_turns_no_op_change_into_new_version(spark, lakehouse):
    def make_change(day: int, player: str, tier: str) -> dict:
        timestamps = {
            "changed_at": timestamp_at(day * DAY),
            "received_at": timestamp_at(0),
        }
        return {
            "change_id": day,
            "player_id": player,
            "is_deleted": False,
            "rank_tier": tier,
            **timestamps,
        }

    initial_changes = [
        make_change(1, "ann", "scout"),
        make_change(3, "ann", "scout"),
        make_change(4, "bob", "elite"),
    ]
    late_changes = [make_change(2, "ann", "veteran")]
    for batch in (initial_changes, late_changes, late_changes):
        merge_profile_changes(
            lakehouse, create_df(spark, PROFILE_CHANGES_SCHEMA, batch)
        )
    assert collect_sorted_rows(
        history_table(lakehouse).read(),
        "player_id",
        "version_no",
        "rank_tier",
        "valid_to",
    ) == [
        ("ann", 1, "scout", timestamp_at(2 * DAY)),
        ("ann", 2, "veteran", timestamp_at(3 * DAY)),
        ("ann", 3, "scout", None),
        ("bob", 1, "elite", None),
    ]
