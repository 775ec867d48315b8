"""Tests for evolving the raw table's schema with new payload fields. Payloads with type mismatches are synthetic."""

import json
from dataclasses import replace

import pytest

from matchlens.functions.payload import decode_added_fields
from matchlens.jobs.drills import NEWER_FIELDS, raw_schema_upgrade
from matchlens.jobs.maintenance import compact_raw_events
from matchlens.schemas import MESSAGES_SCHEMA, RAW_EVENTS_SCHEMA, WIRE_SCHEMA
from matchlens.sources.dataset import input_path
from matchlens.sources.topics import FileTopic
from matchlens.streaming.ingest import run_ingest
from tests.support import (
    DAY,
    write_parquet_file,
    list_data_files,
    event,
    make_message_rows,
    messages,
    payload,
    collect_sorted_rows,
)


def test_type_mismatch_nulls_only_affected_field_at_any_depth(spark):
    cases = [
        (
            {"ping_ms": 7, "perks": ['"a"', None, 1, ["b"]]},
            (7, ['"a"', None, "1", '["b"]'], None),
        ),
        (
            {"perks": [], "device": {"input": "pad", "accuracy": 1}},
            (None, [], {"input": "pad", "accuracy": 1.0}),
        ),
        (
            {"ping_ms": "7", "device": {"input": 3, "accuracy": "1"}},
            (None, None, {"input": "3", "accuracy": None}),
        ),
        (
            {"ping_ms": 7.5, "perks": '["a"]', "device": '{"input": "pad"}'},
            (None, None, None),
        ),
        ({"perks": {"a": 1}, "device": [{"input": "pad"}]}, (None, None, None)),
        ([{"ping_ms": 7}], (None, None, None)),
    ]
    decoded_df = decode_added_fields(
        messages(spark, *(json.dumps(body) for body, _ in cases), None), NEWER_FIELDS
    )
    assert [
        row[1:] for row in collect_sorted_rows(decoded_df, "msg_offset", *NEWER_FIELDS)
    ] == [row for _, row in cases + cases[-1:]]


def test_added_columns_keep_existing_files_and_survive_compaction(spark, job, tmp_path):
    lakehouse = job.lakehouse
    topic = FileTopic(str(tmp_path / "topic"))
    write_parquet_file(
        topic.path, MESSAGES_SCHEMA, make_message_rows([payload(event(0, ping_ms=5))])
    )
    run_ingest(topic, job)
    files_before = list_data_files(lakehouse.raw_events().location)

    for _ in range(2):
        lakehouse.added_fields().declare({"ping_ms": "INTEGER"})
    write_parquet_file(
        topic.path, MESSAGES_SCHEMA, make_message_rows([payload(event(1, ping_ms=6))])
    )
    run_ingest(topic, job)
    assert files_before < list_data_files(lakehouse.raw_events().location)
    expected = [("e0", None), ("e1", 6)]
    assert (
        collect_sorted_rows(
            spark.sql(f"SELECT event_id, ping_ms FROM {lakehouse.raw_events().name}")
        )
        == expected
    )

    reopened_lakehouse = replace(lakehouse, prefix=f"{lakehouse.prefix}later_")
    compact_raw_events(reopened_lakehouse)
    assert (
        collect_sorted_rows(
            reopened_lakehouse.raw_events().read(), "event_id", "ping_ms"
        )
        == expected
    )


@pytest.mark.parametrize(
    "fields",
    [
        {},
        {"ping_ms": "double"},
        *({"ping_ms": "int", name: "int"} for name in ("kills", "Kills", "a`b")),
    ],
)
def test_rejects_incompatible_schema_changes(lakehouse, fields):
    lakehouse.added_fields().declare({"ping_ms": "int"})
    with pytest.raises(ValueError):
        lakehouse.added_fields().declare(fields)
    assert lakehouse.raw_events().columns == RAW_EVENTS_SCHEMA | {"ping_ms": "int"}


def test_new_columns_are_populated_only_after_schema_upgrade(spark, tmp_path):
    new_fields = {
        "ping_ms": 9,
        "perks": ["x"],
        "device": {"input": "pad", "accuracy": 0.5},
    }
    write_parquet_file(
        input_path(tmp_path, "raw_events"), RAW_EVENTS_SCHEMA, [event(0)]
    )
    for offset in (1, 7 * DAY):
        message_rows = make_message_rows([payload(event(offset, **new_fields))], offset)
        write_parquet_file(
            input_path(tmp_path, "telemetry_messages"), MESSAGES_SCHEMA, message_rows
        )
    upgraded_df = raw_schema_upgrade(spark, str(tmp_path))
    added_columns = ["ping_ms", "perks", "device_input", "device_accuracy"]
    assert upgraded_df.columns == [*WIRE_SCHEMA, *added_columns]
    assert collect_sorted_rows(upgraded_df, "event_id", "accuracy", *added_columns) == [
        ("e0", 0.3, None, None, None, None),
        ("e1", 0.3, None, None, None, None),
        (f"e{7 * DAY}", 0.3, 9, ["x"], "pad", 0.5),
    ]
