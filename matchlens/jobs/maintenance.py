"""Table maintenance jobs: topic replay merge, compaction, and player erasure.

Ingestion must be stopped while any of these jobs runs. Each is safe to rerun after a failure.
"""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, lit, when, zeroifnull

from matchlens.functions.columns import any_of, present
from matchlens.functions.payload import decode_messages
from matchlens.functions.rules import DEFAULT_RULES, RuleBook
from matchlens.functions.times import is_on_days
from matchlens.jobs.anomalies import rebuild_anomalies
from matchlens.jobs.catalog import create_tables, load_tables
from matchlens.jobs.feature_store import serving_table, weekly_table
from matchlens.learning.scoring import score_table
from matchlens.operators.joins import broadcast_if_small, look_up
from matchlens.operators.ranking import first_row_per_key
from matchlens.operators.sieve import build_bloom_filter, probe_bloom_filter
from matchlens.plans.profiles import get_latest_changes
from matchlens.schemas import WIRE_SCHEMA
from matchlens.session import run_concurrently, unsorted_partition_writes
from matchlens.sources.dataset import read_events, read_profile_changes
from matchlens.sources.folders import Folder, materialise
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import Partitions, Table
from matchlens.sources.topics import input_topic

log = logging.getLogger(__name__)

_EVENT_KEY = ["event_id"]


@dataclass(frozen=True)
class ReplayReport:
    """Replayed message counts by outcome. ``repeated`` counts duplicates of the inserted events."""

    inserted: int
    repeated: int
    already_stored: int
    skipped: int


@dataclass(frozen=True)
class DayCompactionStats:
    """Number of rows kept and removed by compaction in one daily partition."""

    kept: int
    removed: int


def decode_replay(messages: DataFrame) -> DataFrame:
    """Decode replayed messages into events with partition and offset, using broker time as ``event_received``."""
    decoded = decode_messages(messages).drop("msg_key", "msg_value")
    return materialise(decoded.withColumnRenamed("broker_time", "event_received"))


def merge_replay(lakehouse: Lakehouse, replayed: DataFrame) -> ReplayReport:
    """Append the earliest copy of each ``decode_replay`` event whose id is not in any raw table partition."""
    table = lakehouse.raw_events().create()
    has_id = present(*_EVENT_KEY)
    replay_counts = replayed.groupBy(*_EVENT_KEY).count()
    # Scan only the id column; the semi join passes on only the ids that appear in the replay.
    stored_ids = (
        look_up(
            table.read().select(*_EVENT_KEY),
            replay_counts.filter(has_id),
            _EVENT_KEY,
            "semi",
        )
        .distinct()
        .toDF("stored_id")
    )
    is_new = has_id & isnull("stored_id")
    observation = Observation()
    # Observe after the last shuffle so that retried tasks are not double-counted.
    observed = replay_counts.join(
        stored_ids, col("event_id") == col("stored_id"), "left"
    ).observe(
        observation,
        F.sum(when(is_new, col("count"))).alias("new"),
        F.sum(when(present("stored_id"), col("count"))).alias("already_stored"),
        F.sum(when(~has_id, col("count"))).alias("skipped"),
    )
    new_ids = materialise(observed.filter(is_new).drop("stored_id"))
    new_count, already_stored, skipped = (
        observation.get[name] or 0 for name in ("new", "already_stored", "skipped")
    )

    inserted = 0
    if new_count:
        new_events = look_up(replayed.filter(has_id), new_ids, _EVENT_KEY, "semi")
        inserted = table.append(
            first_row_per_key(
                new_events,
                _EVENT_KEY,
                ["event_received", "msg_partition", "msg_offset"],
            )
        ).rows
    for core_table in lakehouse.core_tables():
        core_table.give_up_loads()
    report = ReplayReport(
        inserted,
        repeated=new_count - inserted,
        already_stored=already_stored,
        skipped=skipped,
    )
    log.info("merged a replay into %s: %s", table.name, report)
    return report


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return the event ids that appear in more than one row."""
    return (
        events.filter(present(*_EVENT_KEY))
        .groupBy(*_EVENT_KEY)
        .count()
        .filter("count > 1")
        .select(*_EVENT_KEY)
    )


def build_duplicate_id_filter(events: DataFrame) -> DataFrame:
    """Build a materialised Bloom filter of duplicate event ids. It is valid until rows are added to the events."""
    return build_bloom_filter(find_duplicate_ids(events), "xxhash64(event_id)")


def compact_raw_events(
    lakehouse: Lakehouse,
    *,
    deleted: DataFrame | None = None,
    retries: DataFrame | None = None,
) -> dict[str | None, DayCompactionStats]:
    """Deduplicate the raw table, drop blank rows and compact small files. Return statistics per day.

    The earliest received row is kept for each event id, across all partitions. Duplicates are detected from the id
    column, only their rows are ranked, and only partitions that lose rows or have many small files are rewritten.
    Bloom filter false positives are harmless: a unique row ranks first for its id and is kept.
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` controls the output file size.

    Args:
        deleted: Materialised players whose rows are dropped from partitions that are rewritten anyway. This happens
            after ranking, so a later duplicate cannot replace a dropped row, and is not counted in the report.
        retries: Precomputed ``build_duplicate_id_filter`` result for the table, if available.
    """
    table = lakehouse.raw_events().create()
    table.require_whole_loads()
    events = table.read()
    has_content = any_of(
        present(name) for name in table.columns if name != "event_received"
    )

    def count_removed_by_day(df: DataFrame, retained: DataFrame) -> Counter[str | None]:
        day = table.partitioning.value().cast("string").alias("day")
        deltas = df.select(day, lit(1).alias("rows")).union(
            retained.select(day, lit(-1))
        )
        return Counter(
            dict(
                deltas.groupBy("day")
                .agg(F.sum("rows").alias("rows"))
                .filter("rows > 0")
                .collect()
            )
        )

    def apply_bloom_filter(df: DataFrame, maybe_duplicate: bool) -> DataFrame:
        return (
            probe_bloom_filter(df, "event_id", bloom_filter, "_passed")
            .filter(col("_passed") == maybe_duplicate)
            .drop("_passed")
        )

    bloom_filter = build_duplicate_id_filter(events) if retries is None else retries
    candidates = materialise(apply_bloom_filter(events, maybe_duplicate=True))
    order = [
        asc_nulls_last(name)
        for name in ("event_received", *WIRE_SCHEMA)
        if name not in _EVENT_KEY
    ]
    deduplicated = materialise(first_row_per_key(candidates, _EVENT_KEY, order))
    blank_rows = table.read_partitions([None]).filter(~has_content)

    initial_counts = table.row_counts()
    removed_counts = count_removed_by_day(
        candidates.unionByName(blank_rows), retained=deduplicated
    )
    days = removed_counts.keys() | table.fragmented()
    unique_events = apply_bloom_filter(
        table.read_partitions(days).filter(has_content), maybe_duplicate=False
    )
    compacted = unique_events.unionByName(
        deduplicated.filter(is_on_days("event_time", days))
    )
    if deleted is not None:
        compacted = compacted.join(broadcast_if_small(deleted), "player_id", "anti")
    table.without_shuffle().rewrite(compacted, days)
    report = {
        day: DayCompactionStats(count - removed_counts[day], removed_counts[day])
        for day, count in initial_counts.items()
    }
    for day in sorted(report, key=str):
        log.info("compacted %s on %s: %s", table.name, day, report[day])
    return report


def find_deleted_players(changes: DataFrame) -> DataFrame:
    """Return the players whose latest profile change is an account deletion."""
    return get_latest_changes(changes).filter("is_deleted").select("player_id")


def erase_players(
    lakehouse: Lakehouse, players: DataFrame, *, raw_days: Partitions | None = None
) -> DataFrame:
    """Delete the players' rows and return the removed and remaining row counts per table and day.

    Covers the core tables, plus the archive, feature store and model scores if they exist.
    ``raw_days`` optionally limits the raw table scan to the partitions that can still contain these players.
    """
    raw, *tables = create_tables(lakehouse)
    optional_tables = (
        lakehouse.archived_events(),
        weekly_table(lakehouse),
        serving_table(lakehouse),
        score_table(lakehouse),
    )
    tables += [
        table.create()
        for table in optional_tables
        if Folder(lakehouse.spark, table.location).exists()
    ]
    players = broadcast_if_small(materialise(players.select("player_id").distinct()))
    erasures = [
        partial(erase_from, raw, players, raw_days),
        *(partial(erase_from, table, players) for table in tables),
    ]
    # The threads share a SparkSession, so the first to finish must not reset these settings for the others.
    with unsorted_partition_writes(lakehouse.spark):
        reports = run_concurrently(lakehouse.spark, erasures)
    return reduce(DataFrame.union, reports)


def erase_from(
    table: Table, players: DataFrame, among: Partitions | None = None
) -> DataFrame:
    """Delete the players' rows from one table, rewriting only the affected partitions.

    ``among`` limits the partitions to scan; all are scanned by default.
    A table that is not partitioned by day is reported under a single null date.
    """
    table.require_whole_loads()
    source = table.read() if among is None else table.read_partitions(among)
    player_rows = source.join(players, "player_id", "semi")
    removed_counts = materialise(
        player_rows.groupBy(table.partitioning.value())
        .count()
        .toDF("partition", "removed")
    )
    affected_partitions = [
        partition
        for (partition,) in removed_counts.select(
            col("partition").cast("string")
        ).collect()
    ]
    table.without_shuffle().rewrite(
        table.read_partitions(affected_partitions).join(players, "player_id", "anti"),
        affected_partitions,
    )
    day = (
        col("partition")
        if table.partitioning.data_type == "date"
        else lit(None).cast("date")
    )
    return (
        removed_counts.unionByName(
            table.partition_sizes().toDF("partition", "left"), allowMissingColumns=True
        )
        .groupBy(lit(table.short_name).alias("table_name"), day.alias("event_date"))
        .agg(
            zeroifnull(F.sum("removed")).alias("rows_removed"),
            zeroifnull(F.sum("left")).alias("rows_left"),
        )
    )


def run_maintenance(
    lakehouse: Lakehouse,
    changes: DataFrame,
    rules: RuleBook = DEFAULT_RULES,
    *,
    deleted: DataFrame | None = None,
    retries: DataFrame | None = None,
) -> None:
    """Compact the raw table, erase the accounts deleted in ``changes``, and rebuild anomalies.

    Each raw partition is rewritten at most once: compaction drops the deleted accounts' rows in the same write.

    Args:
        deleted: Materialised ``find_deleted_players`` result for the changes, if available.
        retries: Precomputed ``build_duplicate_id_filter`` result for the raw table, if available.
    """
    for table in lakehouse.core_tables():
        table.require_whole_loads()
    if deleted is None:
        deleted = materialise(find_deleted_players(changes))
    report = compact_raw_events(lakehouse, deleted=deleted, retries=retries)
    erase_players(
        lakehouse,
        deleted,
        raw_days=[day for day, stats in report.items() if not stats.removed],
    )
    rebuild_anomalies(lakehouse, rules)


def topic_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replayed topic twice and return the raw table. The second merge inserts nothing."""
    events = read_events(spark, data_dir)
    messages = input_topic(data_dir).batch(spark)
    lakehouse, replayed = run_concurrently(
        spark, [partial(Lakehouse.holding, events), partial(decode_replay, messages)]
    )
    merge_replay(lakehouse, replayed)
    merge_replay(lakehouse, replayed)
    return lakehouse.raw_events().read()


def raw_events_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after compaction has removed duplicate and unparseable rows."""
    lakehouse = Lakehouse.holding(read_events(spark, data_dir))
    compact_raw_events(lakehouse)
    return lakehouse.raw_events().read()


def player_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted accounts from the raw, anomaly and feature tables, and return row counts per table and day."""
    lakehouse = Lakehouse.scratch(spark)
    load_tables(lakehouse, read_events(spark, data_dir))
    return erase_players(
        lakehouse, find_deleted_players(read_profile_changes(spark, data_dir))
    )
