"""Standard analyst reports on the raw, anomaly and feature tables.

Ranked reports are top-k queries, so each task keeps only its local top rows. Ties are broken by the remaining
columns to make the results deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    desc_nulls_last,
    zeroifnull,
)

from matchlens.functions.risk import risk_sort_key
from matchlens.functions.times import utc_day
from matchlens.plans.anomalies import detect_anomalies
from matchlens.plans.features import player_days
from matchlens.sources.dataset import read_events
from matchlens.sources.lakehouse import Lakehouse

# Row limit of the longest reports.
_PAGE_SIZE = 20
_COMBAT_COLUMNS = (
    "total_kills",
    "total_deaths",
    "kd_ratio",
    "avg_accuracy",
    "risk_score",
)
_ANOMALY_COLUMNS = ("anomaly_type", "severity", "anomaly_reason")


def _top_n(
    df: DataFrame,
    limit: int,
    desc_columns: Sequence[Column | str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    return df.orderBy(
        *map(desc_nulls_last, desc_columns), *map(asc_nulls_last, tiebreakers)
    ).limit(limit)


def latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest events with their main metrics."""
    columns = ("player_id", "accuracy", "movement_speed", "reaction_time_ms")
    return _top_n(
        events.select("event_id", "event_time", *columns),
        limit,
        ["event_time"],
        ["event_id", *columns],
    )


def latest_anomalies(anomalies: DataFrame, limit: int = _PAGE_SIZE) -> DataFrame:
    """Return the latest anomalies with their type, severity and reason."""
    projected = anomalies.select(
        "event_id", "event_time", "player_id", *_ANOMALY_COLUMNS
    )
    return _top_n(
        projected, limit, ["event_time"], ["event_id", "player_id", *_ANOMALY_COLUMNS]
    )


def recent_cheaters(anomalies: DataFrame, limit: int = _PAGE_SIZE) -> DataFrame:
    """Return the players with the latest anomalies, one row per anomaly."""
    return latest_anomalies(anomalies, limit).select(
        "player_id", *_ANOMALY_COLUMNS, "event_time"
    )


def daily_risk(features: DataFrame, limit: int = _PAGE_SIZE) -> DataFrame:
    """Return the latest day's highest-risk players, adding rows from earlier days if needed to reach ``limit``."""
    projected = features.select("feature_date", "player_id", *_COMBAT_COLUMNS)
    return _top_n(projected, limit, ["feature_date", risk_sort_key()], ["player_id"])


def _top_by_risk(features: DataFrame, limit: int) -> DataFrame:
    return _top_n(features, limit, [risk_sort_key()], ["player_id", "feature_date"])


def top_risk(features: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-risk player-days across all dates with their combat stats."""
    return _top_by_risk(features, limit).select("player_id", *_COMBAT_COLUMNS)


def cheat_hunt(features: DataFrame, limit: int = 5) -> DataFrame:
    """Return the highest-risk player-days across all dates with their cheat indicators."""
    indicator_columns = (
        "avg_accuracy",
        "max_movement_speed",
        "total_anomalies",
        "risk_score",
    )
    return _top_by_risk(features, limit).select("player_id", *indicator_columns)


def event_totals(events: DataFrame) -> DataFrame:
    """Return one row with the event, player and match counts, and the first and last event date."""
    per_player_match = events.groupBy("player_id", "match_id").agg(
        count("*").alias("events"),
        F.min("event_time").alias("earliest"),
        F.max("event_time").alias("latest"),
    )
    return per_player_match.agg(
        zeroifnull(F.sum("events")).alias("total_events"),
        count_distinct("player_id").alias("unique_players"),
        count_distinct("match_id").alias("unique_matches"),
        utc_day(F.min("earliest")).alias("earliest_event"),
        utc_day(F.max("latest")).alias("latest_event"),
    )


STORED_REPORTS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "latest-events": lambda lakehouse: latest_events(
        lakehouse.raw_events().attach().read_newest(_PAGE_SIZE)
    ),
    "event-totals": lambda lakehouse: event_totals(
        lakehouse.raw_events().attach().read()
    ),
    "latest-anomalies": lambda lakehouse: latest_anomalies(
        lakehouse.anomaly_events().attach().read_newest(_PAGE_SIZE)
    ),
    "recent-cheaters": lambda lakehouse: recent_cheaters(
        lakehouse.anomaly_events().attach().read_newest(_PAGE_SIZE)
    ),
    "daily-risk": lambda lakehouse: daily_risk(
        lakehouse.player_features().attach().read_newest(_PAGE_SIZE)
    ),
    "top-risk": lambda lakehouse: top_risk(lakehouse.player_features().attach().read()),
    "cheat-hunt": lambda lakehouse: cheat_hunt(
        lakehouse.player_features().attach().read()
    ),
}


def stored_report(lakehouse: Lakehouse, name: str) -> DataFrame:
    """Run one of ``STORED_REPORTS`` on its catalog table. Reports on the latest rows scan only the latest dates."""
    return STORED_REPORTS[name](lakehouse)


def report_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest stored events with their main metrics."""
    return latest_events(read_events(spark, data_dir))


def report_latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest anomalies with their type, severity and reason."""
    return latest_anomalies(detect_anomalies(read_events(spark, data_dir)))


def report_recent_cheaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player and anomaly details for the twenty latest anomalies."""
    return recent_cheaters(detect_anomalies(read_events(spark, data_dir)))


def report_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's twenty highest-risk players with their combat stats."""
    return daily_risk(player_days(read_events(spark, data_dir)))


def report_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk player-days with their combat stats."""
    return top_risk(player_days(read_events(spark, data_dir)))


def report_cheat_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-risk player-days with their main cheat indicators."""
    return cheat_hunt(player_days(read_events(spark, data_dir)))


def raw_events_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's event, player and match counts, and its date range."""
    return event_totals(read_events(spark, data_dir))


def raw_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary stored events, leaving the table registered as the temp view ``raw_events``."""
    read_events(spark, data_dir).createOrReplaceTempView("raw_events")
    return spark.sql("SELECT * FROM raw_events LIMIT 10")
