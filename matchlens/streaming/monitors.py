"""Streaming aggregations over event-time windows: region metrics, anomaly bursts and play periods."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, session_window, window
from pyspark.sql.streaming import StreamingQuery

from matchlens.functions.columns import alias_columns, present
from matchlens.functions.rules import DEFAULT_RULES, RuleBook, is_anomaly
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import Folder
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import ByDayOf
from matchlens.streaming.job import StreamJob, run_replay
from matchlens.streaming.revisions import MergeOnReadTable

REGION_MINUTES_SCHEMA = {
    "window_start": "timestamp",
    "region": "string",
    "events": "bigint",
    "anomalies": "bigint",
    "players": "bigint",
    "avg_accuracy": "double",
}

ANOMALY_BURSTS_SCHEMA = {
    "player_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "anomalies": "bigint",
    "max_accuracy": "double",
    "max_movement_speed": "double",
}

_BY_WINDOW_DAY = ByDayOf("window_start")


def _with_first_seen_markers(job: StreamJob, df: DataFrame, *keys: str) -> DataFrame:
    """Add a key-only marker row, flagged ``is_sighting``, for the first occurrence of each key combination.

    Streaming aggregations do not support exact distinct counts. Counting markers provides one, using a small
    state row per value that expires with its window instead of an unbounded set per window.
    """
    markers_df = job.distinct(df.select(*keys)).withColumn("is_sighting", lit(True))
    return df.withColumn("is_sighting", lit(False)).unionByName(
        markers_df, allowMissingColumns=True
    )


def region_minutes(lakehouse: Lakehouse) -> MergeOnReadTable:
    """Return the table of traffic and anomaly metrics per minute and region."""
    return MergeOnReadTable(
        lakehouse,
        "region_minutes",
        REGION_MINUTES_SCHEMA,
        ["window_start", "region"],
        _BY_WINDOW_DAY,
    )


def start_region_monitor(
    events: DataFrame, job: StreamJob, rules: RuleBook = DEFAULT_RULES
) -> list[StreamingQuery]:
    """Upsert into ``region_minutes``, updating each one-minute window from its first event until it closes."""
    on_time_df, quarantine_query = job.timely("region_minutes", events)
    minute_window = window("event_time", "1 minute")
    windowed_df = on_time_df.select(
        minute_window,
        "region",
        "player_id",
        "accuracy",
        is_anomaly(rules).alias("is_anomaly"),
    )
    metrics_df = (
        _with_first_seen_markers(job, windowed_df, "window", "region", "player_id")
        .groupBy("window", "region")
        .agg(
            count_if(~col("is_sighting")).alias("events"),
            count_if("is_anomaly").alias("anomalies"),
            count_if(col("is_sighting") & present("player_id")).alias("players"),
            avg("accuracy").alias("avg_accuracy"),
        )
        .withColumn("window_start", col("window.start"))
    )
    return [region_minutes(job.lakehouse).follow(job, metrics_df), quarantine_query]


def anomaly_bursts(lakehouse: Lakehouse) -> MergeOnReadTable:
    """Return the table of sliding windows in which a player reached the anomaly threshold."""
    return MergeOnReadTable(
        lakehouse,
        "anomaly_bursts",
        ANOMALY_BURSTS_SCHEMA,
        ["player_id", "window_start"],
        _BY_WINDOW_DAY,
    )


def start_anomaly_bursts(
    events: DataFrame,
    job: StreamJob,
    rules: RuleBook = DEFAULT_RULES,
    min_anomalies: int = 5,
) -> list[StreamingQuery]:
    """Emit each five-minute window (one-minute slide) once a player has ``min_anomalies`` distinct anomalous events."""
    on_time_df, quarantine_query = job.timely("anomaly_bursts", events)
    anomalies_df = on_time_df.filter(
        present("player_id", "event_id") & is_anomaly(rules)
    ).select(
        window("event_time", "5 minutes", "1 minute"),
        "player_id",
        "event_id",
        "accuracy",
        "movement_speed",
    )
    bursts_df = (
        _with_first_seen_markers(job, anomalies_df, "window", "player_id", "event_id")
        .groupBy("window", "player_id")
        .agg(
            count_if("is_sighting").alias("anomalies"),
            F.max("accuracy").alias("max_accuracy"),
            F.max("movement_speed").alias("max_movement_speed"),
        )
        .filter(col("anomalies") >= min_anomalies)
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return [anomaly_bursts(job.lakehouse).follow(job, bursts_df), quarantine_query]


def _period_aggregates() -> dict[str, Column]:
    """Return the play period aggregates. State columns are named by function, so each function may appear only once."""
    return {
        "started_at": F.min("event_time"),
        "ended_at": F.max("event_time"),
        "events": count("*"),
        "anomalies": F.sum("anomalies"),
    }


def start_play_periods(
    events: DataFrame,
    job: StreamJob,
    rules: RuleBook = DEFAULT_RULES,
    gap: str = "5 minutes",
) -> list[StreamingQuery]:
    """Append each session window to ``play_periods`` once the watermark confirms inactivity longer than ``gap``."""
    on_time_df, quarantine_query = job.timely("play_periods", events)
    periods_df = (
        on_time_df.filter(present("player_id"))
        .select(
            "player_id", "event_time", is_anomaly(rules).cast("int").alias("anomalies")
        )
        .groupBy("player_id", session_window("event_time", gap))
        .agg(*alias_columns(_period_aggregates()))
        .drop("session_window")
    )
    return [
        job.log_to("silver", "play_periods", periods_df, ByDayOf("started_at")),
        quarantine_query,
    ]


def read_play_periods(job: StreamJob) -> DataFrame:
    """Union the closed periods in the table with the open periods in the last batch's state store."""
    closed_df = job.read_log("silver", "play_periods")
    checkpoint = job.checkpoint("play_periods")
    if not Folder(job.spark, f"{checkpoint}/commits").names():
        return closed_df
    state_df = job.spark.read.format("statestore").load(checkpoint)
    return closed_df.unionByName(
        state_df.select("value.*")
        .drop("session_window")
        .toDF("player_id", *_period_aggregates())
    )


def stream_region_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and return event, anomaly and player counts and mean accuracy per minute and region."""
    return region_minutes(
        run_replay(start_region_monitor, read_events(spark, data_dir)).lakehouse
    ).read()


def stream_anomaly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with at least five anomalies in a sliding five-minute window."""
    return anomaly_bursts(
        run_replay(start_anomaly_bursts, read_events(spark, data_dir)).lakehouse
    ).read()


def stream_play_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's events by inactivity gap, without relying on client session IDs."""
    return read_play_periods(
        run_replay(start_play_periods, read_events(spark, data_dir))
    )
