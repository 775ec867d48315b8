"""Nightly, backfill and incremental jobs that populate the feature table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlens.functions.rules import DEFAULT_RULES, RuleBook
from matchlens.functions.times import (
    ALL_DAYS,
    DayRange,
    arrived_same_day,
    parse_date,
    utc_now,
)
from matchlens.jobs.anomalies import rebuild_anomalies
from matchlens.operators.joins import look_up
from matchlens.plans.anomalies import detect_anomalies
from matchlens.plans.features import daily_features, with_feature_date
from matchlens.plans.topic import to_raw_events
from matchlens.schemas import PLAYER_DAY_KEYS
from matchlens.session import run_concurrently
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import materialise
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.topics import input_topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run: the date processed and the number of feature rows written."""

    day: date
    rows_written: int


def run_daily_features(
    lakehouse: Lakehouse,
    day: date | str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> DailyRun:
    """Overwrite one day of the feature table. Defaults to yesterday in UTC, based on a single call to ``clock``."""
    day = (
        clock().astimezone(UTC).date() - timedelta(days=1)
        if day is None
        else parse_date(day)
    )
    table = lakehouse.player_features().create()
    events = lakehouse.read_events(DayRange.of(day))
    if events.isEmpty():
        log.warning("no events on %s; %s stays as it is", day, table.name)
        return DailyRun(day, 0)
    anomalies = lakehouse.anomaly_events().attach().read(DayRange.of(day))
    rows_written = table.replace(daily_features(events, anomalies)).rows
    log.info("wrote %d rows for %s to %s", rows_written, day, table.name)
    return DailyRun(day, rows_written)


def backfill_features(lakehouse: Lakehouse, days: DayRange = ALL_DAYS) -> int:
    """Backfill every day in the range that has events in a single pass, and return the number of rows written.

    Whole partitions are swapped in only after all are computed, so an interrupted backfill is safe to rerun.
    """
    table = lakehouse.player_features().create()
    anomalies = lakehouse.anomaly_events().attach().read(days)
    rows_written = table.replace(
        daily_features(lakehouse.read_events(days), anomalies)
    ).rows
    log.info("wrote %d rows to %s", rows_written, table.name)
    return rows_written


def catch_up_features(lakehouse: Lakehouse) -> int:
    """Recompute only the days whose events or anomalies are newer than their features, and return the row count."""
    table = lakehouse.player_features().create()
    anomalies = lakehouse.anomaly_events().attach()
    raw_table = lakehouse.raw_events().attach()
    days = (raw_table.newer_than(table) | anomalies.newer_than(table)) - {None}
    rows_written = table.replace(
        daily_features(raw_table.read_partitions(days), anomalies.read_partitions(days))
    ).rows
    log.info("wrote %d rows for %d days to %s", rows_written, len(days), table.name)
    return rows_written


def upsert_features(
    lakehouse: Lakehouse, new_events: DataFrame, rules: RuleBook = DEFAULT_RULES
) -> DataFrame:
    """Upsert features for the player-days affected by ``new_events``, which must already be stored.

    Returns those player-days with a ``change_kind`` of 'inserted' or 'updated'. Features are recomputed
    from the stored events, so the write is idempotent. Other date partitions are not rewritten.
    """
    table = lakehouse.player_features().create()
    days = table.partitions_of(with_feature_date(new_events))
    existing_rows = table.read_partitions(days)
    target_keys = existing_rows.select(
        *PLAYER_DAY_KEYS, lit("updated").alias("change_kind")
    )
    source_keys = with_feature_date(new_events).select(*PLAYER_DAY_KEYS).distinct()
    changes = materialise(
        look_up(source_keys, target_keys, PLAYER_DAY_KEYS, "left").fillna(
            "inserted", ["change_kind"]
        )
    )
    if days:
        events = look_up(
            with_feature_date(lakehouse.read_event_days(days)),
            changes,
            PLAYER_DAY_KEYS,
            "semi",
        )
        unchanged_rows = look_up(existing_rows, changes, PLAYER_DAY_KEYS, "anti")
        table.rewrite(
            unchanged_rows.unionByName(
                daily_features(events, detect_anomalies(events, rules))
            ),
            days,
        )
    return changes


def _build_lakehouse_with_anomalies(
    spark: SparkSession, events: DataFrame, days: DayRange = ALL_DAYS
) -> Lakehouse:
    lakehouse = Lakehouse.scratch(spark, events)
    rebuild_anomalies(lakehouse, days=days)
    return lakehouse


def daily_features_job(
    spark: SparkSession, data_dir: str, day: date | str = "2025-03-10"
) -> DataFrame:
    """Run the daily job for ``day`` and return per-player features, including anomaly counts and risk score."""
    day_range = DayRange.of(day)
    lakehouse = _build_lakehouse_with_anomalies(
        spark, read_events(spark, data_dir), day_range
    )
    run_daily_features(lakehouse, day)
    return lakehouse.player_features().read(day_range)


def daily_features_yesterday(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 3, 15, 0, 30, tzinfo=UTC),
) -> DataFrame:
    """Simulate the nightly run at ``now`` and return the previous day's features from the events received by then."""
    received_events = read_events(spark, data_dir).filter(col("event_received") <= now)
    today = now.astimezone(UTC).date()
    lakehouse = _build_lakehouse_with_anomalies(
        spark, received_events, DayRange(today - timedelta(days=1), today)
    )
    run_daily_features(lakehouse, clock=lambda: now)
    return lakehouse.player_features().read()


def daily_features_backfill(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Backfill the feature table for the full history or a date range, and return its rows."""
    lakehouse = _build_lakehouse_with_anomalies(
        spark, read_events(spark, data_dir), days
    )
    backfill_features(lakehouse, days)
    return lakehouse.player_features().read()


def daily_features_rerun(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("2025-03-09", "2025-03-10", "2025-03-10", "2025-02-01"),
) -> DataFrame:
    """Build features from on-time events, rerun ``days`` to include late-arriving events, and return the table."""
    events = read_events(spark, data_dir)
    on_time_events = events.filter(arrived_same_day())
    lakehouse = Lakehouse.scratch(spark, events)
    table = lakehouse.player_features().create()
    run_concurrently(
        spark,
        [
            lambda: table.replace(
                daily_features(on_time_events, detect_anomalies(on_time_events))
            ),
            lambda: rebuild_anomalies(lakehouse),
        ],
    )
    for day in days:
        run_daily_features(lakehouse, day)
    return table.read()


def features_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert features for the topic's new and late messages, and return every row with its ``change_kind``."""
    events = read_events(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    table = lakehouse.player_features().create()
    new_events, _ = run_concurrently(
        spark,
        [
            lambda: materialise(to_raw_events(input_topic(data_dir).batch(spark))),
            lambda: table.replace(daily_features(events, detect_anomalies(events))),
        ],
    )
    changes = upsert_features(
        replace(lakehouse, events=events.unionByName(new_events)), new_events
    )
    return look_up(table.read(), changes, PLAYER_DAY_KEYS, "left").fillna(
        "kept", ["change_kind"]
    )
