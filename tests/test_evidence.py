"""Tests for exporting evidence clips for moderators."""

import json
from pathlib import Path

from matchlens.jobs.evidence import export_evidence
from matchlens.schemas import RAW_EVENTS_SCHEMA
from tests.support import event, events


def test_export_merges_adjacent_intervals_and_overwrites_on_rerun(spark, lakehouse):
    critical = [event(seconds, accuracy=0.99) for seconds in (0, 0, 60, 120.000001)]
    normal = [event(seconds, player_id="bob") for seconds in (-30.000001, -30, 90)]
    lakehouse.raw_events().create().append(
        events(spark, event(0), *critical, *normal, event(5, match_id="m2"))
    )
    for _ in range(2):
        path = export_evidence(lakehouse)

    lines = [
        line
        for file in Path(path).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    first_clip, second_clip = sorted(
        map(json.loads, lines), key=lambda clip: clip["clip_start"]
    )
    assert (first_clip["critical_events"], second_clip["critical_events"]) == (2, 1)
    clip_events = [(row["event_id"], row["accuracy"]) for row in first_clip["events"]]
    assert clip_events == [("e-30", 0.3), ("e0", 0.99), ("e60", 0.99), ("e90", 0.3)]
    (only_event,) = second_clip["events"]
    assert (
        list(only_event) == list(RAW_EVENTS_SCHEMA)
        and only_event["event_time"] == "2025-03-10T12:02:00.000001Z"
    )
