"""Tests for stateful streaming jobs, restarting the job between micro-batches."""

import random
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from matchlens.operators.live_smoothing import _EwmaProcessor
from matchlens.schemas import PROFILE_CHANGES_SCHEMA, RAW_EVENTS_SCHEMA
from matchlens.session import session_settings
from matchlens.sources.dataset import input_path, read_events, stream_parquet
from matchlens.sources.replay import MIN_SLICES_SETTING, Replay
from matchlens.sources.tables import Table
from matchlens.streaming.alerts import (
    BUCKETS_SETTING,
    read_player_alerts,
    start_alert_cooldown,
    stream_alert_cooldown,
)
from matchlens.streaming.job import StreamJob
from matchlens.streaming.monitors import (
    read_play_periods,
    region_minutes,
    start_play_periods,
    start_region_monitor,
    stream_anomaly_bursts,
    stream_play_periods,
    stream_region_monitor,
)
from matchlens.streaming.players import (
    current_profiles,
    live_risk,
    smoothed_accuracy,
    start_live_risk,
    start_profile_upsert,
    start_smoothed_accuracy,
)
from matchlens.streaming.revisions import MergeOnReadTable
from matchlens.streaming.watch import start_suspect_victims, stream_suspect_victims
from tests.support import (
    DAY,
    write_parquet_file,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    event,
    events,
    collect_sorted_rows,
)


def run_batches(
    job, start_queries, *batches: list[dict], columns=RAW_EVENTS_SCHEMA
) -> None:
    """Write each batch while the job is stopped, then run the job. An empty batch only restarts the job."""
    source_dir = job.lakehouse.path("inbox")
    for batch in batches:
        if batch:
            write_parquet_file(source_dir, columns, batch)
        job.wait(start_queries(stream_parquet(job.spark, source_dir, columns), job))


def remove_checkpoint_commit(job, sink: str, batch_id: int) -> None:
    """Simulate a crash between writing a batch to the sink and committing it to the checkpoint."""
    for file in Path(job.checkpoint(sink), "commits").glob(f"*{batch_id}*"):
        file.unlink()


def make_cheat_event(seconds: float, **overrides: object) -> dict:
    return event(seconds, accuracy=0.99, **overrides)


def test_replay_delivers_all_rows_in_arrival_order(spark):
    arrival_seconds = [5, 1, 1, 1, 1, 9, 3, 7, 2, 8]
    with session_settings(spark, {MIN_SLICES_SETTING: 4}):
        replay = Replay(events(spark, *map(event, arrival_seconds)), "event_received")
    batches = []
    for stream in replay.deliveries():
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(
                collect_sorted_rows(batch_df, "event_received")
            )
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    expected = [(timestamp_at(seconds),) for seconds in sorted(arrival_seconds)]
    assert len(batches) > 2
    assert [row for rows in batches for row in rows] == expected
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(batches))


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (stream_alert_cooldown, "player_alerts"),
        (stream_region_monitor, "region_minutes"),
        (stream_anomaly_bursts, "anomaly_bursts"),
        (stream_play_periods, "play_periods"),
        (stream_suspect_victims, "suspect_victims"),
    ],
)
def test_late_and_null_event_time_rows_are_quarantined_unchanged(
    spark, tmp_path, monkeypatch, job, query, table
):
    quarantined_rows = [
        event(0, event_received=timestamp_at(301), weapon_id="smg", position_z=1.5),
        event(1, event_time=None, ammo=3),
    ]
    write_parquet_file(
        input_path(tmp_path, "raw_events"),
        RAW_EVENTS_SCHEMA,
        [event(2), *quarantined_rows],
    )
    monkeypatch.setattr(StreamJob, "scratch", lambda _: job)
    with session_settings(spark, {MIN_SLICES_SETTING: 1}):
        query(spark, str(tmp_path))
    assert_same_rows(
        job.read_log("bronze", f"{table}_set_aside"), events(spark, *quarantined_rows)
    )


def test_out_of_order_anomaly_revises_published_alerts(job):
    run_batches(
        job,
        start_alert_cooldown,
        [
            make_cheat_event(30),
            make_cheat_event(80),
            make_cheat_event(90),
            make_cheat_event(90),
        ],
    )
    assert collect_sorted_rows(
        read_player_alerts(job.lakehouse), "alert_time", "anomalies"
    ) == [(timestamp_at(30), 2), (timestamp_at(90), 2)]

    run_batches(
        job,
        start_alert_cooldown,
        [make_cheat_event(0, event_received=timestamp_at(100)), make_cheat_event(5000)],
        [make_cheat_event(5059), make_cheat_event(5060)],
    )
    assert collect_sorted_rows(
        read_player_alerts(job.lakehouse), "alert_time", "last_time", "anomalies"
    ) == [
        (timestamp_at(0), timestamp_at(30), 2),
        (timestamp_at(80), timestamp_at(90), 3),
        (timestamp_at(5000), timestamp_at(5059), 2),
        (timestamp_at(5060), timestamp_at(5060), 1),
    ]


def test_cooldown_keeps_initial_bucket_count_across_restarts(spark, job):
    for num_buckets, seconds in ((1, 0), (1000, 30)):
        with session_settings(spark, {BUCKETS_SETTING: num_buckets}):
            run_batches(
                job,
                start_alert_cooldown,
                [
                    make_cheat_event(seconds),
                    make_cheat_event(seconds, player_id=f"p{seconds}"),
                ],
            )
    assert collect_sorted_rows(
        read_player_alerts(job.lakehouse), "player_id", "anomalies"
    ) == [("ann", 2), ("p0", 1), ("p30", 1)]


def test_region_monitor_counts_distinct_players_across_batches(job):
    run_batches(
        job,
        start_region_monitor,
        [event(0), event(1, player_id=None)],
        [make_cheat_event(59), event(2, player_id="bob")],
    )
    remove_checkpoint_commit(job, "region_minutes", 1)
    run_batches(job, start_region_monitor, [])
    assert collect_sorted_rows(
        region_minutes(job.lakehouse).read(), "events", "anomalies", "players"
    ) == [(4, 1, 2)]


def test_inactivity_equal_to_gap_duration_does_not_end_play_period(job):
    bridging_event = make_cheat_event(300, event_received=timestamp_at(600))
    run_batches(
        job,
        start_play_periods,
        [event(0), event(600)],
        [bridging_event, event(900.000001)],
        [event(9000)],
        [event(9001)],
    )
    assert job.read_log("silver", "play_periods").count() == 2
    assert collect_sorted_rows(
        read_play_periods(job), "started_at", "ended_at", "events", "anomalies"
    ) == [
        (timestamp_at(0), timestamp_at(600), 3, 1),
        (timestamp_at(900.000001), timestamp_at(900.000001), 1, 0),
        (timestamp_at(9000), timestamp_at(9001), 2, 0),
    ]


def test_victim_join_matches_regardless_of_arrival_order(job):
    def make_death_event(seconds: float, team: int = 2) -> dict:
        return event(seconds, player_id="bob", team_id=team, is_alive=False)

    hit = make_cheat_event(
        3, event_id="hit", damage_dealt=10, event_received=timestamp_at(303)
    )
    deaths = [
        make_death_event(2.999999),
        make_death_event(3),
        make_death_event(4, team=1),
        make_death_event(8),
        make_death_event(8.000001),
    ]
    run_batches(job, start_suspect_victims, deaths, [hit, hit])
    assert collect_sorted_rows(
        job.read_log("silver", "suspect_victims"), "death_time"
    ) == [(timestamp_at(3),), (timestamp_at(8),)]


def test_live_risk_counts_late_rows_and_is_idempotent_on_retry(job):
    run_batches(
        job,
        start_live_risk,
        [event(0), event(DAY)],
        [make_cheat_event(1, event_received=timestamp_at(5 * DAY))],
    )
    remove_checkpoint_commit(job, "live_risk", 1)
    run_batches(job, start_live_risk, [])
    totals = collect_sorted_rows(
        live_risk(job.lakehouse).read(),
        "total_events",
        "total_anomalies",
        "avg_accuracy",
    )
    assert totals == [(1, 0, 0.3), (2, 1, pytest.approx(0.645))]


def test_smoothed_accuracy_resumes_from_stored_state(job):
    null_time_event = event(1, event_time=None, accuracy=0.1)
    run_batches(
        job,
        start_smoothed_accuracy,
        [event(0, accuracy=0.5)],
        [null_time_event, event(1, accuracy=0.9)],
    )
    remove_checkpoint_commit(job, "smoothed_accuracy", 1)
    run_batches(job, start_smoothed_accuracy, [])
    expected = 0.2 * 0.1 + 0.8 * (0.2 * 0.9 + 0.8 * 0.5)
    assert collect_sorted_rows(smoothed_accuracy(job.lakehouse).read()) == [
        ("ann", 3, 1, pytest.approx(expected), timestamp_at(1))
    ]


def test_hot_key_ewma_matches_sequential_computation(job):
    rng = random.Random(1)
    rows = [event(n / 100, accuracy=rng.random()) for n in range(5000)]
    run_batches(
        job,
        start_smoothed_accuracy,
        rng.sample(rows[:2500], 2500),
        rng.sample(rows[2500:], 2500),
    )
    ewma, spike_count = rows[0]["accuracy"], 0
    for row in rows[1:]:
        ewma, spike_count = 0.2 * row["accuracy"] + 0.8 * ewma, spike_count + (
            row["accuracy"] - ewma > 0.3
        )
    state = collect_sorted_rows(
        smoothed_accuracy(job.lakehouse).read(), "readings", "leaps", "ewma"
    )
    assert state == [(5000, spike_count, pytest.approx(ewma, rel=1e-14))]


def test_smoothing_passes_batch_to_python_in_small_chunks(
    spark, job, tmp_path, monkeypatch
):
    log_path = str(tmp_path / "held")
    original_condense = _EwmaProcessor.condense

    def condense_and_log(processor, batches):
        buffered_batches = list(batches)
        with open(log_path, "a") as file:
            file.write(f"{sum(map(len, buffered_batches))}\n")
        return original_condense(processor, iter(buffered_batches))

    monkeypatch.setattr(_EwmaProcessor, "condense", condense_and_log)
    run_batches(
        job,
        start_smoothed_accuracy,
        [event(n * 10, player_id=f"p{n % 2}") for n in range(4000)],
    )
    chunk_sizes = [int(line) for line in Path(log_path).read_text().split()]
    assert sum(chunk_sizes) == 4000 and max(chunk_sizes) < 200
    assert collect_sorted_rows(
        smoothed_accuracy(job.lakehouse).read(), "player_id", "readings"
    ) == [("p0", 2000), ("p1", 2000)]


def played(player: str, seconds: int) -> dict:
    return event(seconds, player_id=player)


def renamed(player: str, seconds: int) -> dict:
    timestamps = {
        "changed_at": timestamp_at(seconds),
        "received_at": timestamp_at(seconds),
    }
    return {
        "change_id": seconds,
        "player_id": player,
        "is_deleted": False,
        **timestamps,
    }


@pytest.mark.parametrize(
    ("start", "table_of", "row", "columns"),
    [
        (start_live_risk, live_risk, played, RAW_EVENTS_SCHEMA),
        (start_smoothed_accuracy, smoothed_accuracy, played, RAW_EVENTS_SCHEMA),
        (start_profile_upsert, current_profiles, renamed, PROFILE_CHANGES_SCHEMA),
    ],
)
def test_small_batch_does_not_scan_or_rewrite_large_table(
    spark, job, monkeypatch, start, table_of, row, columns
):
    table = table_of(job.lakehouse)
    run_batches(job, start, [row(f"p{n}", 0) for n in range(300)], columns=columns)
    files_before = list_data_files(table.revisions.location)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_scan", None)
        run_batches(job, start, [row("p0", 20), row("p0", 21)], columns=columns)

    assert files_before < list_data_files(table.revisions.location)
    assert table.revisions.read().count() == 301
    catalog_df = spark.table(f"{job.lakehouse.namespace('silver')}.{table.name}")
    assert catalog_df.count() == 300
    assert_same_rows(catalog_df, table.read())


def test_stale_profile_change_does_not_restore_deleted_player(job):
    def make_change(seconds: int, player: str, is_deleted: bool = False) -> dict:
        timestamps = {
            "changed_at": timestamp_at(seconds),
            "received_at": timestamp_at(0),
        }
        return {
            "change_id": seconds,
            "player_id": player,
            "is_deleted": is_deleted,
            **timestamps,
        }

    deletions = [
        make_change(5, "ann", is_deleted=True),
        make_change(6, "bob", is_deleted=True),
    ]
    run_batches(
        job,
        start_profile_upsert,
        deletions,
        [make_change(1, "ann"), make_change(9, "bob")],
        columns=PROFILE_CHANGES_SCHEMA,
    )
    assert collect_sorted_rows(
        current_profiles(job.lakehouse).read(), "player_id", "change_id"
    ) == [("bob", 9)]


def test_compaction_removes_only_superseded_revisions(job):
    columns = {"player_id": "string", "kills": "int"}
    table = MergeOnReadTable(
        job.lakehouse, "scores", columns, ["player_id"], job.lakehouse.by_player()
    )

    def start_queries(stream, stream_job):
        return [replace(table, fold_every=2).follow(stream_job, stream)]

    run_batches(
        job,
        start_queries,
        [event(kills=1), event(player_id="bob", kills=7)],
        [event(kills=2)],
        [event(kills=3)],
    )
    assert collect_sorted_rows(table.read()) == [("ann", 3), ("bob", 7)]
    assert collect_sorted_rows(table.revisions.read()) == [
        ("ann", 2, 1),
        ("ann", 3, 2),
        ("bob", 7, 0),
    ]
