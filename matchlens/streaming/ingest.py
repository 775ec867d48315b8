"""Ingestion job that writes topic messages to the raw table and detected anomalies to the anomaly table."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from matchlens.functions.payload import decode_messages
from matchlens.functions.rules import DEFAULT_RULES, RuleBook
from matchlens.functions.times import LATENESS_SECONDS, midnight, utc_day
from matchlens.plans.anomalies import detect_anomalies
from matchlens.plans.topic import to_raw_events
from matchlens.schemas import EVENT_IDENTITY_COLUMNS, METRICS
from matchlens.sources.folders import materialise
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import Table
from matchlens.sources.topics import FileTopic, Topic, input_topic
from matchlens.streaming.job import StreamJob, run_once


def ingest_sinks(
    messages: DataFrame,
    lakehouse: Lakehouse,
    rules: RuleBook = DEFAULT_RULES,
    broker_clock: bool = False,
) -> list[tuple[Table, DataFrame]]:
    """Pair the raw and anomaly tables with their DataFrames. Late, duplicate and malformed messages are retained.

    The watermark only reports event-time progress in the query's metrics. There are no stateful
    operators, so it does not drop any rows.
    """
    events = to_raw_events(messages, broker_clock, lakehouse.added_fields().read())
    events = events.withWatermark("event_time", f"{LATENESS_SECONDS} seconds")
    anomalies = detect_anomalies(
        decode_messages(messages, (*EVENT_IDENTITY_COLUMNS, *METRICS)), rules
    )
    return [(lakehouse.raw_events(), events), (lakehouse.anomaly_events(), anomalies)]


def start_ingest(
    messages: DataFrame,
    job: StreamJob,
    rules: RuleBook = DEFAULT_RULES,
    broker_clock: bool = False,
) -> list[StreamingQuery]:
    """Start the raw and anomaly sinks, creating their tables if missing."""
    return [
        job.append_to(table, df)
        for table, df in ingest_sinks(messages, job.lakehouse, rules, broker_clock)
    ]


def run_ingest(
    topic: Topic,
    job: StreamJob,
    rules: RuleBook = DEFAULT_RULES,
    broker_clock: bool = False,
) -> None:
    """Ingest the topic until a sink stops, resuming from the job's checkpoints."""
    job.wait(start_ingest(topic.stream(job.spark), job, rules, broker_clock))


def count_stored_rows(lakehouse: Lakehouse) -> DataFrame:
    """Count raw rows, anomaly rows and distinct event IDs per event date."""
    raw = (
        lakehouse.raw_events()
        .read()
        .select("event_time", "event_id", lit(True).alias("is_raw"))
    )
    anomalies = (
        lakehouse.anomaly_events()
        .read()
        .select("event_time", lit(False).alias("is_raw"))
    )
    return (
        raw.unionByName(anomalies, allowMissingColumns=True)
        .groupBy(utc_day("event_time").alias("event_date"))
        .agg(
            count_if("is_raw").alias("raw_rows"),
            count_if(~col("is_raw")).alias("anomaly_rows"),
            count_distinct("event_id").alias("event_ids"),
        )
    )


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic and return the raw table."""
    return (
        run_once(start_ingest, input_topic(data_dir).stream(spark))
        .lakehouse.raw_events()
        .read()
    )


def stream_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic and return the anomaly table."""
    return (
        run_once(start_ingest, input_topic(data_dir).stream(spark))
        .lakehouse.anomaly_events()
        .read()
    )


def ingest_restart_recovery(
    spark: SparkSession, data_dir: str, outage_from: date = date(2025, 3, 17)
) -> DataFrame:
    """Simulate restart recovery and return row counts after each run: pre-outage, post-outage and with no new data."""
    messages = input_topic(data_dir).batch(spark)
    job = StreamJob.scratch(spark)
    topic = FileTopic(job.lakehouse.path("inbox"))
    before_outage = col("broker_time") < midnight(outage_from)
    counts = []
    for run_no, arrival_filter in enumerate(
        [before_outage, ~before_outage, None], start=1
    ):
        if arrival_filter is not None:
            messages.filter(arrival_filter).write.mode("append").parquet(topic.path)
        run_ingest(topic, job)
        counts.append(
            materialise(
                count_stored_rows(job.lakehouse).select(
                    lit(run_no).alias("run_no"), "*"
                )
            )
        )
    return reduce(DataFrame.union, counts)
