"""Tests for the ingestion job and its sources. The malformed messages are synthetic."""

import threading
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matchlens.jobs.anomalies import audit_anomalies, rebuild_anomalies
from matchlens.jobs.maintenance import (
    compact_raw_events,
    decode_replay,
    erase_players,
    merge_replay,
)
from matchlens.jobs.workflow import run_workflow
from matchlens.schemas import MESSAGES_SCHEMA
from matchlens.sources.parquet import ParquetTable
from matchlens.sources.topics import FileTopic, KafkaTopic, from_kafka_records
from matchlens.streaming.ingest import run_ingest, start_ingest
from tests.support import (
    DAY,
    BASE_TIME,
    write_parquet_file,
    list_data_files,
    event,
    create_df,
    make_message_rows,
    payload,
    collect_sorted_rows,
)

HONEST = payload(event(0))
CHEATING = payload(event(1, accuracy=0.99))


@pytest.fixture
def topic(tmp_path) -> FileTopic:
    return FileTopic(str(tmp_path / "topic"), max_files_per_batch=1)


def produce_messages(topic: FileTopic, *values: bytes | str | None) -> None:
    write_parquet_file(topic.path, MESSAGES_SCHEMA, make_message_rows(values))


def counts(job) -> tuple[int, int]:
    return (
        job.lakehouse.raw_events().read().count(),
        job.lakehouse.anomaly_events().read().count(),
    )


def test_retains_late_duplicate_and_malformed_messages(job, topic):
    produce_messages(topic, HONEST, CHEATING)
    run_ingest(topic, job)
    produce_messages(
        topic, CHEATING, payload(event(-3 * DAY, accuracy=0.99)), "not json", None
    )
    run_ingest(topic, job)
    assert counts(job) == (6, 3)
    assert audit_anomalies(job.lakehouse).isEmpty()


def test_replaying_uncommitted_batch_is_idempotent(job, topic):
    produce_messages(topic, HONEST, CHEATING, CHEATING, None)
    run_ingest(topic, job)
    rows_before = collect_sorted_rows(job.lakehouse.raw_events().read())
    for commit in Path(job.lakehouse.path("checkpoints")).glob("*/commits/*"):
        commit.unlink()

    run_ingest(topic, job)
    assert collect_sorted_rows(job.lakehouse.raw_events().read()) == rows_before
    assert counts(job) == (4, 2)


def erase_bob(lakehouse) -> None:
    erase_players(
        lakehouse, create_df(lakehouse.spark, {"player_id": "string"}, [("bob",)])
    )


@pytest.mark.parametrize(
    ("upkeep", "left"),
    [(compact_raw_events, (3, 3)), (rebuild_anomalies, (4, 3)), (erase_bob, (3, 2))],
)
def test_batch_replay_after_maintenance_does_not_duplicate_or_restore_rows(
    job, topic, upkeep, left
):
    produce_messages(
        topic,
        HONEST,
        CHEATING,
        CHEATING,
        payload(event(2, player_id="bob", accuracy=0.99)),
    )
    run_ingest(topic, job)
    for commit in Path(job.lakehouse.path("checkpoints")).glob("*/commits/*"):
        commit.unlink()
    upkeep(job.lakehouse)
    assert counts(job) == left

    run_ingest(topic, job)
    assert counts(job) == left


@pytest.mark.parametrize("checkpoints_are_lost", [False, True])
def test_maintenance_fails_until_partial_batch_is_recovered(
    spark, job, topic, monkeypatch, checkpoints_are_lost
):
    produce_messages(topic, HONEST, CHEATING)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetTable, "append", None)
        run_ingest(topic, job)
    for maintenance_task in (compact_raw_events, rebuild_anomalies, erase_bob):
        with pytest.raises(RuntimeError, match="unfinished"):
            maintenance_task(job.lakehouse)

    if checkpoints_are_lost:
        merge_replay(job.lakehouse, decode_replay(topic.batch(spark)))
    else:
        run_ingest(topic, job)
    rebuild_anomalies(job.lakehouse)
    assert counts(job) == (2, 1)


def test_ingestion_resumes_after_compaction(job, topic):
    produce_messages(topic, HONEST, HONEST)
    run_ingest(topic, job)
    compact_raw_events(job.lakehouse)
    produce_messages(topic, CHEATING)
    run_ingest(topic, job)
    assert counts(job) == (2, 1)


def test_streaming_job_runs_until_any_sink_stops(spark, job, topic):
    live_job = replace(job, interval="100 milliseconds")
    produce_messages(topic, HONEST)
    queries = start_ingest(topic.stream(spark), live_job)
    produce_messages(topic, CHEATING)
    for query in queries:
        query.processAllAvailable()

    threading.Timer(0.2, queries[1].stop).start()
    live_job.wait(queries)
    assert not any(query.isActive for query in queries)
    assert counts(job) == (2, 1)


def test_sink_failure_fails_job_and_stops_other_queries(spark, job, topic):
    def fail(_):
        raise OSError("disk full")

    live_job = replace(job, interval="100 milliseconds")
    produce_messages(topic, HONEST)
    queries = [
        live_job.each_batch("fine", topic.stream(spark), id),
        live_job.each_batch("broken", topic.stream(spark), fail),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        live_job.wait(queries)
    assert not queries[0].isActive


def test_workflow_is_idempotent(lakehouse, topic):
    produce_messages(topic, HONEST, CHEATING)
    first_reports = run_workflow(lakehouse, topic)
    row_counts = {name: len(rows) for name, rows in first_reports.items()}
    assert row_counts == {"latest-events": 2, "latest-anomalies": 1, "daily-risk": 1}
    assert run_workflow(lakehouse, topic) == first_reports


def test_workflow_recomputes_only_partitions_with_new_events(lakehouse, topic):
    produce_messages(topic, HONEST, payload(event(DAY)))
    run_workflow(lakehouse, topic)
    features = lakehouse.player_features()
    files_before = list_data_files(features.location)
    produce_messages(topic, CHEATING)
    run_workflow(lakehouse, topic)
    assert collect_sorted_rows(features.read(), "total_events", "total_anomalies") == [
        (1, 0),
        (2, 1),
    ]
    assert list_data_files(features.location) & files_before == {
        name for name in files_before if "2025-03-11" in name
    }


def test_kafka_options_use_consistent_start_position_and_tolerate_data_loss():
    assert KafkaTopic("broker:9092").options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "raw.telemetry",
        "failOnDataLoss": "false",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10000000",
    }
    options = KafkaTopic(
        "broker:9092",
        start_at=datetime(1970, 1, 2, tzinfo=UTC),
        max_messages_per_batch=5,
    ).options()
    assert (options["startingTimestamp"], options["maxOffsetsPerTrigger"]) == (
        "86400000",
        "5",
    )


def test_kafka_records_are_mapped_to_messages_schema(spark):
    columns = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    messages_df = from_kafka_records(
        create_df(spark, columns, [(b"k", b"v", 2, 7, BASE_TIME)])
    )
    assert dict(messages_df.dtypes) == MESSAGES_SCHEMA
    assert collect_sorted_rows(messages_df) == [(7, 2, BASE_TIME, b"k", b"v")]
