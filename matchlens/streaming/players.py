"""Streaming per-player state: daily risk, smoothed accuracy and current profile.

State must never expire, because arbitrarily late rows still count. Each batch looks up only its own keys in the
state store and appends only their updated rows, so its cost does not grow with the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when
from pyspark.sql.streaming import StreamingQuery

from matchlens.functions.columns import present
from matchlens.functions.risk import RISK_METRICS, risk_score
from matchlens.functions.rules import DEFAULT_RULES, RuleBook
from matchlens.operators.live_smoothing import SMOOTHING_SETTINGS, track_ewma
from matchlens.plans.features import count_anomalies, with_feature_date
from matchlens.schemas import (
    METRICS,
    PLAYER_DAY_KEYS,
    PROFILE_ATTRIBUTES,
    PROFILE_CHANGES_SCHEMA,
    subset_schema,
)
from matchlens.session import session_settings
from matchlens.sources.dataset import read_events, read_profile_changes
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import ByDate
from matchlens.streaming.job import StreamJob, run_replay
from matchlens.streaming.revisions import MergeOnReadTable

LIVE_RISK_SCHEMA = {
    "feature_date": "date",
    "player_id": "string",
    "total_events": "bigint",
    "total_anomalies": "bigint",
    **{f"avg_{metric}": "double" for metric in RISK_METRICS},
    "risk_score": "double",
}

SMOOTHED_ACCURACY_SCHEMA = {
    "player_id": "string",
    "readings": "bigint",
    "leaps": "bigint",
    "ewma": "double",
    "last_received": "timestamp",
}

CURRENT_PROFILES_SCHEMA = subset_schema(
    PROFILE_CHANGES_SCHEMA,
    "player_id",
    "change_id",
    "changed_at",
    *PROFILE_ATTRIBUTES,
    "is_deleted",
)


def live_risk(lakehouse: Lakehouse) -> MergeOnReadTable:
    """Return the table of running totals, means and risk scores per player and day."""
    return MergeOnReadTable(
        lakehouse,
        "live_risk",
        LIVE_RISK_SCHEMA,
        PLAYER_DAY_KEYS,
        ByDate("feature_date"),
    )


def start_live_risk(
    events: DataFrame, job: StreamJob, rules: RuleBook = DEFAULT_RULES
) -> list[StreamingQuery]:
    """Upsert each batch's updated player-day aggregates into ``live_risk``."""
    daily_risk_df = (
        with_feature_date(events)
        .filter(present("player_id"))
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            count("event_id").alias("total_events"),
            count_anomalies(rules).alias("total_anomalies"),
            *(avg(metric).alias(f"avg_{metric}") for metric in RISK_METRICS),
        )
        .withColumn("risk_score", risk_score())
    )
    return [live_risk(job.lakehouse).follow(job, daily_risk_df)]


def smoothed_accuracy(lakehouse: Lakehouse) -> MergeOnReadTable:
    """Return the table of each player's accuracy EWMA and number of spikes above it."""
    return MergeOnReadTable(
        lakehouse,
        "smoothed_accuracy",
        SMOOTHED_ACCURACY_SCHEMA,
        ["player_id"],
        lakehouse.by_player(),
    )


def start_smoothed_accuracy(
    events: DataFrame, job: StreamJob, alpha: float = 0.2, leap: float = 0.3
) -> list[StreamingQuery]:
    """Upsert the updated EWMA state of the players in each batch into ``smoothed_accuracy``."""
    readings_df = events.filter(present("player_id", "accuracy"))
    # Add an epsilon so that floating-point error is not counted as a spike.
    ewma_df = track_ewma(
        readings_df,
        "player_id",
        "event_received",
        ["event_time"],
        "accuracy",
        alpha,
        leap + 1e-9,
    )
    with session_settings(job.spark, SMOOTHING_SETTINGS):
        return [
            smoothed_accuracy(job.lakehouse).follow(
                job, ewma_df.toDF(*SMOOTHED_ACCURACY_SCHEMA)
            )
        ]


def current_profiles(lakehouse: Lakehouse) -> MergeOnReadTable:
    """Return the table of non-deleted players' latest profiles, resolved by change time rather than arrival order."""
    keys = ["player_id"]
    order_by = ["changed_at", "change_id"]
    partitioning = lakehouse.by_player()
    return MergeOnReadTable(
        lakehouse,
        "current_profiles",
        CURRENT_PROFILES_SCHEMA,
        keys,
        partitioning,
        order_by,
        stands="NOT is_deleted",
    )


def start_profile_upsert(changes: DataFrame, job: StreamJob) -> list[StreamingQuery]:
    """Apply each batch of changes to ``current_profiles``.

    A delete nulls the attributes and leaves a tombstone, so a late-arriving older change cannot restore the player.
    """
    masked_attributes = {
        name: when(~col("is_deleted"), col(name)) for name in PROFILE_ATTRIBUTES
    }
    return [
        current_profiles(job.lakehouse).follow(
            job, changes.withColumns(masked_attributes).select(*CURRENT_PROFILES_SCHEMA)
        )
    ]


def stream_live_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily risk score as computed by the stream ahead of the nightly job."""
    events = read_events(spark, data_dir).select(
        "event_id", "event_time", "event_received", "player_id", *METRICS
    )
    return live_risk(run_replay(start_live_risk, events).lakehouse).read()


def stream_ewma_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full history and return each player's accuracy EWMA and spike count."""
    readings_df = read_events(spark, data_dir).select(
        "player_id", "event_received", "event_time", "accuracy"
    )
    return smoothed_accuracy(
        run_replay(start_smoothed_accuracy, readings_df).lakehouse
    ).read()


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed in arrival order and return each player's current profile."""
    job = run_replay(
        start_profile_upsert,
        read_profile_changes(spark, data_dir),
        arrival="received_at",
    )
    return current_profiles(job.lakehouse).read().drop("is_deleted")
