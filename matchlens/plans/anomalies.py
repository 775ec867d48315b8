"""Rule-based anomaly detection and anomaly summaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    grouping_id,
    size,
    sort_array,
    when,
)

from matchlens.functions.columns import is_true, present
from matchlens.functions.rules import DEFAULT_RULES, RuleBook, is_anomaly
from matchlens.functions.times import utc_day
from matchlens.schemas import EVENT_IDENTITY_COLUMNS, METRICS
from matchlens.sources.dataset import read_events

_SEVERITIES = ("critical", "high", "medium")
_RULE_FLAGS = {
    "accuracy": "by_accuracy",
    "reaction_time_ms": "by_reaction",
    "movement_speed": "by_speed",
    "headshot_ratio": "by_headshot",
    "view_angle_change": "by_view",
}


def detect_anomalies(events: DataFrame, rules: RuleBook = DEFAULT_RULES) -> DataFrame:
    """Return one anomaly table row per event that violates a rule. Supports batch and streaming input."""
    return events.filter(rules.any_holds()).select(
        *EVENT_IDENTITY_COLUMNS,
        rules.anomaly_type().alias("anomaly_type"),
        rules.anomaly_reason().alias("anomaly_reason"),
        rules.severity().alias("severity"),
        *(col(metric).alias(f"original_{metric}") for metric in METRICS),
    )


def summarise_anomalies(anomalies: DataFrame) -> DataFrame:
    """Aggregate anomalies per player and day. Rows without an event id contribute their type but are not counted."""
    anomaly_types = sort_array(collect_set("anomaly_type"))
    counted_severity = when(present("event_id"), col("severity"))
    return (
        anomalies.filter(present("event_time"))
        .groupBy(utc_day("event_time").alias("feature_date"), "player_id")
        .agg(
            count("event_id").alias("total_anomalies"),
            *(
                count_if(counted_severity == severity).alias(f"{severity}_count")
                for severity in _SEVERITIES
            ),
            size(anomaly_types).alias("distinct_anomaly_types"),
            anomaly_types.alias("anomaly_types"),
        )
    )


def trend_anomalies(anomalies: DataFrame) -> DataFrame:
    """Count anomalies and distinct players by day, type and severity. Null event times are grouped under a null date."""
    return anomalies.groupBy(
        utc_day("event_time").alias("event_date"), "anomaly_type", "severity"
    ).agg(count("*").alias("anomalies"), count_distinct("player_id").alias("players"))


def count_rule_combinations(events: DataFrame) -> DataFrame:
    """Count events and distinct players for each combination of built-in rules that fire together."""
    flags = [
        is_true(rule.holds()).alias(_RULE_FLAGS[rule.metric])
        for rule in DEFAULT_RULES.rules
    ]
    combinations = events.groupBy(*flags).agg(
        count("*").alias("events"), count_distinct("player_id").alias("players")
    )
    # The unpartitioned window is safe: five boolean flags produce at most 32 rows.
    return combinations.withColumn(
        "event_share", col("events") / F.sum("events").over(Window.partitionBy())
    )


def cube_anomaly_rates(events: DataFrame) -> DataFrame:
    """Compute anomaly rates for every grouping set of region, client version and weapon.

    Events are pre-aggregated by the dimensions and flagged player to limit the rows the cube expands.
    """
    dimensions = ["region", "client_version", "weapon_id"]
    is_flagged = is_anomaly()
    return (
        events.groupBy(
            *dimensions, when(is_flagged, col("player_id")).alias("flagged_player")
        )
        .agg(count("*").alias("events"), count_if(is_flagged).alias("anomalies"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("events").alias("events"),
            F.sum("anomalies").alias("anomalies"),
            count_distinct("flagged_player").alias("flagged_players"),
        )
        .withColumn("anomaly_rate", col("anomalies") / col("events"))
        .select(
            "rolled_up",
            *dimensions,
            "events",
            "anomalies",
            "anomaly_rate",
            "flagged_players",
        )
    )


def player_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's daily anomaly counts, types and severities."""
    return summarise_anomalies(detect_anomalies(read_events(spark, data_dir)))


def anomaly_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily anomalies and flagged players by type and severity, to help spot emerging cheats."""
    return trend_anomalies(detect_anomalies(read_events(spark, data_dir)))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the five rules fire together, since an anomaly's reason records only the first match."""
    return count_rule_combinations(read_events(spark, data_dir))


def anomaly_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report anomaly rates by region, client version and weapon, including all subtotals."""
    return cube_anomaly_rates(read_events(spark, data_dir))
