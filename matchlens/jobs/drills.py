"""Drills for procedures that interrupt ingestion (maintenance and schema evolution), run on a copy of the data."""

from datetime import date
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from matchlens.functions.times import midnight, utc_day
from matchlens.jobs.anomalies import rebuild_anomalies
from matchlens.jobs.maintenance import (
    find_deleted_players,
    run_maintenance,
    build_duplicate_id_filter,
)
from matchlens.operators.joins import broadcast_if_small
from matchlens.operators.sieve import build_duplicate_key_filter, probe_bloom_filter
from matchlens.schemas import Columns
from matchlens.sources.batches import MicroBatch
from matchlens.sources.dataset import read_events, read_profile_changes
from matchlens.sources.folders import materialise
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import Table
from matchlens.sources.topics import FileTopic, input_topic
from matchlens.streaming.ingest import ingest_sinks, run_ingest
from matchlens.streaming.job import StreamJob

DEFAULT_STOP_DATE = date(2025, 3, 17)
# Fields added in client version 1.3.
NEWER_FIELDS: Columns = {
    "ping_ms": "int",
    "perks": "array<string>",
    "device": "struct<input:string,accuracy:double>",
}

_UNLIMITED_FILES = 2**31 - 1
_INJECTED_FAILURE_MESSAGE = "stopped on purpose between a write and its checkpoint"


def maintenance_window_run(
    spark: SparkSession, data_dir: str, stop_date: date = DEFAULT_STOP_DATE
) -> DataFrame:
    """Return daily row counts after ingestion stops mid-batch, after maintenance, and after ingestion resumes."""
    lakehouse = Lakehouse.holding(read_events(spark, data_dir))
    profile_changes = read_profile_changes(spark, data_dir)
    deleted_players = materialise(find_deleted_players(profile_changes))
    job = StreamJob(lakehouse, interval=None)
    deleted_lookup = broadcast_if_small(deleted_players)
    rebuild_anomalies(lakehouse)
    topic = FileTopic(lakehouse.path("inbox"), _UNLIMITED_FILES)
    pre_stop_messages, post_stop_messages = _split_topic(spark, data_dir, stop_date)

    pre_stop_messages.write.parquet(topic.path)
    for table, stream_df in ingest_sinks(
        topic.stream(spark), lakehouse, broker_clock=True
    ):
        _write_without_checkpoint(job, table.create(), stream_df)
    # Maintenance only removes rows, so the duplicate ID filter can be reused until ingestion resumes.
    duplicate_filter = build_duplicate_id_filter(lakehouse.raw_events().read())
    counts = [
        _count_rows_at_stage("stopped", lakehouse, deleted_lookup, duplicate_filter)
    ]

    run_maintenance(
        lakehouse, profile_changes, deleted=deleted_players, retries=duplicate_filter
    )
    counts.append(
        _count_rows_at_stage("maintained", lakehouse, deleted_lookup, duplicate_filter)
    )

    post_stop_messages.write.mode("append").parquet(topic.path)
    run_ingest(topic, job, broker_clock=True)
    duplicate_filter = build_duplicate_key_filter(
        lakehouse.raw_events().read(), "event_id"
    )
    return reduce(
        DataFrame.union,
        [
            *counts,
            _count_rows_at_stage(
                "resumed", lakehouse, deleted_lookup, duplicate_filter
            ),
        ],
    )


def raw_schema_upgrade(
    spark: SparkSession, data_dir: str, stop_date: date = DEFAULT_STOP_DATE
) -> DataFrame:
    """Stop ingestion, add the nested fields sent by newer clients to the schema, resume, and return the raw table."""
    job = StreamJob(Lakehouse.holding(read_events(spark, data_dir)), interval=None)
    topic = FileTopic(job.lakehouse.path("inbox"))
    for messages, fields in zip(
        _split_topic(spark, data_dir, stop_date), ({}, NEWER_FIELDS), strict=True
    ):
        job.lakehouse.added_fields().declare(fields)
        messages.write.mode("append").parquet(topic.path)
        run_ingest(topic, job)
    device_cols = {
        f"device_{name}": col(f"device.{name}") for name in ("input", "accuracy")
    }
    return (
        job.lakehouse.raw_events()
        .read()
        .withColumns(device_cols)
        .drop("event_received", "device")
    )


def _split_topic(
    spark: SparkSession, data_dir: str, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    messages = input_topic(data_dir).batch(spark)
    is_before_cutoff = col("broker_time") < midnight(cutoff_date)
    return messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff)


def _write_without_checkpoint(
    job: StreamJob, table: Table, stream_df: DataFrame
) -> None:
    def append_then_fail(batch: MicroBatch) -> None:
        table.append_batch(batch)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    try:
        job.wait([job.each_batch(table.short_name, stream_df, append_then_fail)])
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise


def _count_rows_at_stage(
    stage: str,
    lakehouse: Lakehouse,
    deleted_players: DataFrame,
    duplicate_filter: DataFrame,
) -> DataFrame:
    events = probe_bloom_filter(
        lakehouse.raw_events().read(), "event_id", duplicate_filter, "may_repeat"
    )
    # IDs absent from the Bloom filter are unique, so they can be counted without being shuffled.
    unique_id, possible_duplicate_id = (
        when(col("may_repeat") == hit, col("event_id")) for hit in (False, True)
    )
    events = events.join(
        deleted_players.withColumn("is_erased", lit(True)), "player_id", "left"
    )
    anomalies = (
        lakehouse.anomaly_events()
        .read()
        .select("event_time", lit(False).alias("is_raw"))
    )
    return materialise(
        events.select(
            "event_time",
            "event_id",
            "may_repeat",
            "is_erased",
            lit(True).alias("is_raw"),
        )
        .unionByName(anomalies, allowMissingColumns=True)
        .groupBy(lit(stage).alias("stage"), utc_day("event_time").alias("event_date"))
        .agg(
            count_if("is_raw").alias("raw_rows"),
            count_if(~col("is_raw")).alias("anomaly_rows"),
            (count(unique_id) + count_distinct(possible_duplicate_id)).alias(
                "event_ids"
            ),
            count_if("is_erased").alias("erased_player_rows"),
        )
    )
