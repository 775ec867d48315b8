"""Tests that map-side combiners reduce the rows for a hot key before the shuffle without data loss."""

from collections import Counter

from pyspark.sql.functions import window

from matchlens.operators.combiners import pack_timestamps, partial_deduplicate
from tests.support import timestamp_at, event, events, collect_sorted_rows


def test_partial_deduplicate_keeps_one_full_row_per_key_per_partition(spark):
    rows = [event(0, kills=1)] * 500 + [
        event(0, event_id=None, kills=2),
        event(1, event_id="e0", kills=3),
    ]
    deduplicated_df = partial_deduplicate(
        events(spark, *rows).repartition(2), ["event_id", "event_time"]
    )
    assert collect_sorted_rows(deduplicated_df, "kills") == [(1,), (1,), (2,), (3,)]


def test_partial_deduplicate_supports_window_keys(spark):
    windows_df = (
        events(spark, event(0), event(59), event(60))
        .coalesce(1)
        .select(window("event_time", "1 minute"))
    )
    assert collect_sorted_rows(
        partial_deduplicate(windows_df, ["window"]).select("window.start")
    ) == [(timestamp_at(0),), (timestamp_at(60),)]


def test_pack_timestamps_preserves_duplicate_counts(spark):
    rows = [*map(event, (0, 0, 0.000001, 7)), event(3, player_id="bob")]
    packed_rows = collect_sorted_rows(
        pack_timestamps(events(spark, *rows).coalesce(1), "player_id", "event_time")
    )
    assert [row[:2] for row in packed_rows] == [
        ("ann", timestamp_at(7)),
        ("bob", timestamp_at(3)),
    ]
    _, _, micros, counts = packed_rows[0]
    offsets = (ts - min(micros) for ts in micros)
    assert dict(zip(offsets, counts, strict=True)) == Counter([0, 0, 1, 7_000_000])
