"""Tests for catalog table layout and recovery from interrupted writes."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit

from matchlens.functions.times import DayRange
from matchlens.schemas import RAW_EVENTS_SCHEMA
from matchlens.session import session_settings
from matchlens.sources.batches import MicroBatch
from matchlens.sources.iceberg import IcebergTable
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.parquet import ParquetTable
from matchlens.sources.tables import ByDayOf, ByPlayer, WriteResult
from tests.support import (
    DAY,
    write_parquet_file,
    list_data_files,
    event,
    events,
    get_executed_plan,
    collect_sorted_rows,
)

TODAY = event(0)
TOMORROW = event(DAY)
UNDATED = event(1, event_time=None)


@pytest.fixture
def table(spark, lakehouse) -> ParquetTable:
    events_table = lakehouse.raw_events().create()
    events_table.append(events(spark, TODAY, TOMORROW, UNDATED))
    return events_table


def ids(table) -> list[str]:
    return [event_id for (event_id,) in collect_sorted_rows(table.read(), "event_id")]


def test_append_returns_row_count_and_partitions(spark, lakehouse):
    table = lakehouse.raw_events().create()
    assert table.append(events(spark)) == WriteResult()
    assert table.append(events(spark, TODAY, TODAY, UNDATED)) == WriteResult(
        3, frozenset({"2025-03-10", None})
    )
    assert table.read().columns == list(RAW_EVENTS_SCHEMA)


def test_single_day_read_prunes_other_partitions(table):
    today_df = table.read(DayRange.of("2025-03-10"))
    assert collect_sorted_rows(today_df, "event_id") == [("e0",)]
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(today_df)


def test_read_newest_skips_older_partitions(spark, table):
    table.append(events(spark, *(event(day * DAY) for day in range(2, 12))))
    assert [table.read_newest(count).count() for count in (1, 5, 13, 99)] == [
        4,
        8,
        13,
        13,
    ]
    assert (f"e{11 * DAY}",) in collect_sorted_rows(table.read_newest(1), "event_id")


def test_day_range_contains_dates_outside_python_range_only_when_unbounded():
    days = [None, "-0001-05-01", "2025-03-09", "2025-03-10", "+10000-01-01"]
    monday = date(2025, 3, 10)
    assert [day for day in days if day in DayRange()] == days
    assert [day for day in days if day in DayRange(first=monday)] == days[3:]
    assert [day for day in days if day in DayRange(last=monday)] == days[1:4]


def test_replace_overwrites_only_specified_partitions(spark, table):
    files_before = list_data_files(table.location)
    table.replace(
        events(spark, event(5)), partitions=["2025-03-10", None, "1999-01-01"]
    )
    assert ids(table) == ["e5", f"e{DAY}"]
    assert list_data_files(table.location) & files_before == {
        name for name in files_before if "2025-03-11" in name
    }


def test_attach_registers_existing_data_under_new_table_name(lakehouse, table):
    assert ids(
        replace(lakehouse, prefix=f"{lakehouse.prefix}again_").raw_events().attach()
    ) == ids(table)


def test_attach_rejects_mismatched_partitioning(table):
    with pytest.raises(ValueError, match="not partitioned"):
        replace(table, partitioning=ByPlayer(3)).attach()


def test_dates_outside_python_range_can_be_written_and_replaced(spark, table):
    timestamps = explode(
        lit(["0000-12-31T23:00:00Z", "1582-10-10T00:00:00Z", "+10000-01-01T01:00:00Z"])
    )
    extreme_dates_df = (
        events(spark, TODAY)
        .withColumn("text", timestamps)
        .withColumn("event_time", col("text").cast("timestamp"))
    )
    write_result = table.append(extreme_dates_df)
    assert table.read_partitions(write_result.partitions).count() == 3
    table.replace(events(spark), write_result.partitions)
    assert len(ids(table.attach())) == len(list_data_files(table.location)) == 3


def test_row_counts_are_exact_for_split_files_empty_files_and_extreme_dates(
    spark, table
):
    timestamps = explode(
        lit(["-0001-05-01T00:00:00Z", "1582-10-10T00:00:00Z", "+10000-01-01T01:00:00Z"])
    )
    extreme_dates_df = (
        events(spark, TODAY)
        .withColumn("text", timestamps)
        .withColumn("event_time", col("text").cast("timestamp"))
    )
    with session_settings(spark, {"parquet.block.size": 1024}):
        table.append(
            events(spark, *map(event, range(500))).unionByName(
                extreme_dates_df.drop("text")
            )
        )
    write_parquet_file(
        Path(table.location, "event_date=2025-03-12"), RAW_EVENTS_SCHEMA, []
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        counts = table.attach().row_counts()
    assert counts == {
        "2025-03-10": 501,
        "2025-03-11": 1,
        None: 1,
        "-0001-05-01": 1,
        "1582-10-10": 1,
        "+10000-01-01": 1,
    }


def test_replayed_batch_appends_only_uncommitted_rows(spark, table, monkeypatch):
    batch = MicroBatch(
        events(spark, TODAY, TODAY, TOMORROW), "a", 1, may_be_replay=True
    )
    original_append = ParquetTable.append

    def fail_during_commit(*args):
        original_append(*args)
        (uncommitted_file,) = Path(table.location).glob(
            "*2025-03-11/load-a-1-*.parquet"
        )
        uncommitted_file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "append", fail_during_commit)
        table.append_batch(batch)
    with pytest.raises(RuntimeError, match="unfinished"):
        table.require_whole_loads()

    assert table.append_batch(batch).rows == 1
    assert table.append_batch(batch).rows == 0
    assert table.append_batch(replace(batch, number=10)).rows == 3
    table.require_whole_loads()


def test_temporary_files_from_failed_write_are_excluded_from_next_commit(spark, table):
    write_parquet_file(
        Path(table.location, "_temporary/0/task_1_0000_m_000000/event_date=2025-03-10"),
        RAW_EVENTS_SCHEMA,
        [event(99)],
    )
    table.append(events(spark, event(5)))
    assert "e99" not in ids(table)


def test_next_job_recovers_rewrite_interrupted_during_swap(table, monkeypatch):
    def delete_partition_and_fail(*_):
        for file in Path(table.location).glob("*2025-03-10/*.parquet"):
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "replace", delete_partition_and_fail)
        table.rewrite(
            table.read_partitions(["2025-03-10"]).withColumn("kills", lit(9)),
            ["2025-03-10"],
        )

    assert collect_sorted_rows(table.create().read(), "event_id", "kills") == [
        ("e0", 9),
        ("e1", None),
        (f"e{DAY}", None),
    ]


def test_completed_rewrite_cleans_up_staging_files(table):
    table.rewrite(table.read_partitions([None]), [None])
    assert not list(Path(f"{table.location}.rewrites").iterdir())


def test_relative_root_resolves_to_same_path_for_reads_and_writes(spark, lakehouse):
    table = (
        replace(lakehouse, root=os.path.relpath(lakehouse.root)).raw_events().create()
    )
    table.append(events(spark, TODAY))
    assert ids(table) == ["e0"]


def test_quotes_in_root_are_allowed_but_unsafe_prefix_is_rejected(spark, lakehouse):
    table = replace(lakehouse, root=f"{lakehouse.root}/o'neil").raw_events().create()
    table.append(events(spark, TODAY))
    assert ids(table) == ["e0"]
    with pytest.raises(ValueError, match="may hold only"):
        Lakehouse(spark, lakehouse.root, prefix="a; DROP")


@pytest.fixture
def iceberg_view(spark) -> IcebergTable:
    """Return an IcebergTable backed by a temp view, since the tests run without the Iceberg runtime."""
    events(spark, TODAY, TOMORROW, UNDATED).createOrReplaceTempView("hidden_days")
    return IcebergTable(
        spark, "hidden_days", "unused", RAW_EVENTS_SCHEMA, ByDayOf("event_time")
    )


def test_iceberg_tables_use_hidden_partitioning_for_dates(iceberg_view):
    assert "USING iceberg PARTITIONED BY (days(event_time))" in iceberg_view.definition
    assert "event_date" not in iceberg_view.definition
    assert (
        "`player_bucket` int"
        in replace(iceberg_view, partitioning=ByPlayer(4)).definition
    )


def test_iceberg_reads_filter_by_timestamp_range(iceberg_view):
    assert collect_sorted_rows(
        iceberg_view.read(DayRange(last=date(2025, 3, 10))), "event_id"
    ) == [("e0",)]
    assert collect_sorted_rows(
        iceberg_view.read_partitions(["2025-03-11", None]), "event_id"
    ) == [("e1",), (f"e{DAY}",)]
    assert collect_sorted_rows(iceberg_view.partition_sizes()) == [
        (date(2025, 3, 10), 1),
        (date(2025, 3, 11), 1),
        (None, 1),
    ]
    assert iceberg_view.row_counts() == {"2025-03-10": 1, "2025-03-11": 1, None: 1}
