"""On-call alerts: one message per severe anomaly, or throttled to at most one alert per player per minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, from_json, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from matchlens.functions.columns import present
from matchlens.functions.payload import decode_messages
from matchlens.functions.rules import DEFAULT_RULES, RuleBook, is_anomaly
from matchlens.functions.times import JSON_TIMESTAMP_OPTIONS
from matchlens.operators.cooldown import track_cooldowns
from matchlens.plans.anomalies import detect_anomalies
from matchlens.schemas import (
    ANOMALY_EVENTS_SCHEMA,
    EVENT_IDENTITY_COLUMNS,
    METRICS,
    to_ddl,
    subset_schema,
)
from matchlens.sources.dataset import read_events
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import ByDayOf
from matchlens.sources.topics import KafkaTopic, input_topic
from matchlens.streaming.job import (
    WATERMARK_DELAY_SECONDS,
    StreamJob,
    run_once,
    run_replay,
)
from matchlens.streaming.revisions import MergeOnReadTable

ALERT_MESSAGE_SCHEMA = subset_schema(
    ANOMALY_EVENTS_SCHEMA,
    "event_id",
    "event_time",
    "player_id",
    "match_id",
    "anomaly_type",
    "anomaly_reason",
    "severity",
)
PLAYER_ALERTS_SCHEMA = {
    "player_id": "string",
    "alert_time": "timestamp",
    "last_time": "timestamp",
    "anomalies": "bigint",
}

BUCKETS_SETTING = "spark.matchlens.cooldown.buckets"
_BUCKETS_PER_TASK = 64


def alert_messages(anomalies: DataFrame) -> DataFrame:
    """Serialize high and critical anomalies as messages with the player ID as ``key`` and a JSON ``value``."""
    value = to_json(struct(*ALERT_MESSAGE_SCHEMA), JSON_TIMESTAMP_OPTIONS)
    return (
        anomalies.filter(col("severity").isin("high", "critical"))
        .select("player_id", value)
        .toDF("key", "value")
    )


def start_alert_messages(
    messages: DataFrame,
    job: StreamJob,
    rules: RuleBook = DEFAULT_RULES,
    forward_to: KafkaTopic | None = None,
) -> list[StreamingQuery]:
    """Append alerts exactly once to ``alert_messages``, and at least once to a Kafka topic if one is given."""
    alerts = alert_messages(
        detect_anomalies(
            decode_messages(messages, (*EVENT_IDENTITY_COLUMNS, *METRICS)), rules
        )
    )
    timestamped_alerts = alerts.withColumn("raised_at", current_timestamp())
    queries = [
        job.log_to(
            "silver",
            "alert_messages",
            timestamped_alerts,
            ByDayOf("raised_at", "received_date"),
        )
    ]
    if forward_to:
        with job.writer("alert_topic", alerts) as writer:
            queries.append(
                writer.format("kafka").options(**forward_to.sink_options()).start()
            )
    return queries


def read_alert_messages(job: StreamJob) -> DataFrame:
    """Read the stored alert messages along with the fields parsed from their JSON values."""
    return (
        job.read_log("silver", "alert_messages")
        .withColumn(
            "alert",
            from_json("value", to_ddl(ALERT_MESSAGE_SCHEMA), JSON_TIMESTAMP_OPTIONS),
        )
        .select(
            col("key").alias("alert_key"), col("value").alias("alert_value"), "alert.*"
        )
        .drop("player_id")
    )


def _alert_table(lakehouse: Lakehouse) -> MergeOnReadTable:
    keys = ["player_id", "alert_time"]
    return MergeOnReadTable(
        lakehouse,
        "player_alerts",
        PLAYER_ALERTS_SCHEMA,
        keys,
        ByDayOf("alert_time"),
        stands="anomalies > 0",
    )


def start_alert_cooldown(
    events: DataFrame,
    job: StreamJob,
    rules: RuleBook = DEFAULT_RULES,
    cooldown_seconds: int = 60,
) -> list[StreamingQuery]:
    """Maintain ``player_alerts``: an anomaly opens an alert that groups the player's anomalies during the cooldown.

    An alert is emitted in the micro-batch containing its first anomaly. If an earlier anomaly arrives out of
    order, any alerts it shifts are retracted by a revision with an anomaly count of zero.
    """
    on_time_events, quarantine_query = job.timely("player_alerts", events)
    anomalies = on_time_events.filter(present("player_id") & is_anomaly(rules))
    num_tasks = job.state_partitions or int(
        job.spark.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = int(
        job.spark.conf.get(BUCKETS_SETTING, str(_BUCKETS_PER_TASK * num_tasks))
    )
    buckets = job.fixed_at_first_start("player_alerts", "buckets", buckets)
    revisions = track_cooldowns(
        anomalies,
        "player_id",
        "event_time",
        cooldown_seconds,
        WATERMARK_DELAY_SECONDS,
        buckets,
    )
    return [
        _alert_table(job.lakehouse).follow(job, revisions.toDF(*PLAYER_ALERTS_SCHEMA)),
        quarantine_query,
    ]


def read_player_alerts(lakehouse: Lakehouse) -> DataFrame:
    """Read all alerts that have not been retracted, including those still open."""
    return _alert_table(lakehouse).read()


def stream_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return keyed JSON alerts for its high and critical anomalies."""
    return read_alert_messages(
        run_once(start_alert_messages, input_topic(data_dir).stream(spark))
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical events and return their alerts, throttled to one per player per minute."""
    return read_player_alerts(
        run_replay(start_alert_cooldown, read_events(spark, data_dir)).lakehouse
    )
