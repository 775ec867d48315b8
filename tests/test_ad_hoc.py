"""Tests for reconciling topic messages with stored events."""

import re

from matchlens.jobs.ad_hoc import reconcile_topic
from matchlens.operators import sieve
from matchlens.schemas import MESSAGES_SCHEMA
from matchlens.session import session_settings
from matchlens.sources.topics import FileTopic
from tests.support import (
    write_parquet_file,
    timestamp_at,
    event,
    events,
    make_message_rows,
    payload,
    collect_sorted_rows,
)

SENT_EVENTS = [event(0), event(1, kills=1), event(-1), event(2, event_id=None)]
EXPECTED_RECONCILED_ROWS = [
    (0, 0, "e0", "stored", 2, timestamp_at(-5)),
    (0, 1, "e1", "differs", 1, timestamp_at(1)),
    (0, 2, "e-1", "new", 0, None),
    (0, 3, None, "no_id", 0, None),
]


def reconcile(lakehouse):
    stored_events = [*map(event, range(1000)), event(-5, event_id="e0"), SENT_EVENTS[3]]
    lakehouse.raw_events().create().append(events(lakehouse.spark, *stored_events))
    topic = FileTopic(lakehouse.path("inbox"))
    write_parquet_file(
        topic.path, MESSAGES_SCHEMA, make_message_rows(map(payload, SENT_EVENTS))
    )
    return reconcile_topic(lakehouse, topic)


def test_unmatched_stored_events_are_not_shuffled(spark, lakehouse, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = reconcile(lakehouse)
        assert collect_sorted_rows(result_df) == EXPECTED_RECONCILED_ROWS
    result_df.explain("formatted")
    exchange_row_counts = re.findall(r"rowCount=([\d.E+]+)", capsys.readouterr().out)
    assert max(map(float, exchange_row_counts)) < 10


def test_bloom_filter_false_positives_do_not_affect_result(lakehouse, monkeypatch):
    monkeypatch.setattr(sieve, "_WORDS", 1)
    monkeypatch.setattr(sieve, "_bits", lambda _: "1L")
    assert collect_sorted_rows(reconcile(lakehouse)) == EXPECTED_RECONCILED_ROWS
