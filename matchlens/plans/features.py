"""Features per player and UTC day.

Ids are matched exactly and events are not deduplicated. Events without a player id form one group per
day, whose anomaly count is zero because its anomalies cannot be attributed to a player.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lag,
    stddev_samp,
    try_divide,
    when,
)

from matchlens.functions.columns import (
    alias_columns,
    checked_int,
    present,
    reusable,
    sum_of,
)
from matchlens.functions.readings import partial_mean_aggs, merge_partial_means
from matchlens.functions.risk import (
    RISK_METRICS,
    risk_sort_key,
    risk_factors,
    risk_score,
)
from matchlens.functions.rules import DEFAULT_RULES, RuleBook, is_anomaly
from matchlens.functions.times import arrived_same_day, utc_day
from matchlens.operators.ranking import top_n_per_key
from matchlens.plans.anomalies import summarise_anomalies
from matchlens.schemas import PLAYER_DAY_KEYS, PLAYER_FEATURES_SCHEMA
from matchlens.sources.dataset import read_events

_AVERAGED_METRICS = (*RISK_METRICS, "headshot_ratio")

# Associative aggregates: each gives the same result over raw events as over partial aggregates.
_EVENT_AGGREGATES = {
    "total_kills": (F.sum, "kills"),
    "total_deaths": (F.sum, "deaths"),
    "total_assists": (F.sum, "assists"),
    "max_accuracy": (F.max, "accuracy"),
    "min_reaction_time_ms": (F.min, "reaction_time_ms"),
    "max_movement_speed": (F.max, "movement_speed"),
}


def with_feature_date(events: DataFrame) -> DataFrame:
    """Drop events without an ``event_time`` and add its UTC date as ``feature_date``."""
    return events.filter(present("event_time")).withColumn(
        "feature_date", utc_day("event_time")
    )


def count_anomalies(rules: RuleBook = DEFAULT_RULES) -> Column:
    """Return an aggregate expression that counts anomalous events with both an event id and a player id."""
    return count_if(present("event_id", "player_id") & is_anomaly(rules))


def daily_features(events: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Build feature table rows from events and their corresponding anomaly table rows.

    Distinct counts on two columns triple the rows in an aggregation, so events are pre-aggregated
    to one row per player-day, session and match.
    """
    per_match = (
        with_feature_date(events)
        .groupBy(*PLAYER_DAY_KEYS, "session_id", "match_id")
        .agg(*_event_totals(), *alias_columns(partial_mean_aggs(_AVERAGED_METRICS)))
    )
    activity = per_match.groupBy(*PLAYER_DAY_KEYS).agg(
        count_distinct("session_id").alias("total_sessions"),
        count_distinct("match_id").alias("total_matches"),
        F.sum("total_events").alias("total_events"),
        *(
            agg_func(name).alias(name)
            for name, (agg_func, _) in _EVENT_AGGREGATES.items()
        ),
        *alias_columns(merge_partial_means(_AVERAGED_METRICS)),
    )
    joined = activity.join(
        summarise_anomalies(anomalies), PLAYER_DAY_KEYS, "left"
    ).fillna(0, ["total_anomalies"])
    return (
        _with_scores(joined)
        .withColumn("last_updated", current_timestamp())
        .select(*PLAYER_FEATURES_SCHEMA)
    )


def player_days(events: DataFrame) -> DataFrame:
    """Compute the player-day features used by analyses directly from events, in a single aggregation.

    Values match the feature table, but distinct counts, anomaly types and the update time are omitted.
    """
    means = (avg(metric).alias(f"avg_{metric}") for metric in _AVERAGED_METRICS)
    per_day = with_feature_date(events).groupBy(*PLAYER_DAY_KEYS)
    return _with_scores(
        per_day.agg(
            *_event_totals(), *means, count_anomalies().alias("total_anomalies")
        )
    )


@reusable
def _event_totals() -> tuple[Column, ...]:
    aggs = (
        agg_func(source_col).alias(name)
        for name, (agg_func, source_col) in _EVENT_AGGREGATES.items()
    )
    return count("event_id").alias("total_events"), *aggs


def _with_scores(totals: DataFrame) -> DataFrame:
    """Add the kill/death ratio and risk score, and cast the totals to int to match the table schema."""
    scores = {
        "kd_ratio": try_divide("total_kills", col("total_deaths") + 1),
        "risk_score": risk_score(),
    }
    int_totals = {
        name: checked_int(name) for name in totals.columns if name.startswith("total_")
    }
    return totals.withColumns(scores | int_totals)


def explain_risk(features: DataFrame) -> DataFrame:
    """Return each player-day's risk factors and their sum alongside the linear risk score."""
    factors = risk_factors()
    return features.select(
        *PLAYER_DAY_KEYS,
        *alias_columns(factors),
        sum_of(factors.values()).alias("factor_score"),
        "risk_score",
    )


def build_review_queue(features: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` players by risk score, with their z-scores within that day."""
    scored = features.filter(present("player_id", "risk_score")).select(
        *PLAYER_DAY_KEYS, "total_anomalies", "risk_score"
    )
    has_variance = F.min(risk_sort_key()) < F.max(risk_sort_key())
    daily_stats = scored.groupBy("feature_date").agg(
        count("*").alias("day_players"),
        avg("risk_score").alias("mean"),
        when(has_variance, stddev_samp("risk_score")).alias("spread"),
    )
    queue = top_n_per_key(
        scored, ["feature_date"], [risk_sort_key().desc(), "player_id"], top_n
    )
    return queue.join(daily_stats, "feature_date").select(
        "feature_date",
        col("place").alias("queue_rank"),
        "player_id",
        "total_anomalies",
        "risk_score",
        try_divide(col("risk_score") - col("mean"), "spread").alias("z_score"),
        "day_players",
    )


def find_risk_jumps(features: DataFrame, min_increase: float = 1.0) -> DataFrame:
    """Return player-days whose risk score rose by more than ``min_increase`` since the player's previous active day."""
    # Each player has one row per day, so partition size is bounded by the number of days.
    player_window = Window.partitionBy("player_id").orderBy("feature_date")
    return (
        features.filter(present("player_id", "risk_score"))
        .select(
            "player_id",
            "feature_date",
            lag("feature_date").over(player_window).alias("previous_date"),
            lag("risk_score").over(player_window).alias("previous_score"),
            "risk_score",
        )
        .withColumn("risk_rise", col("risk_score") - col("previous_score"))
        .filter(col("risk_rise") > min_increase)
    )


def find_stale_days(events: DataFrame) -> DataFrame:
    """Return dates whose events arrived after the day ended, with counts of stale and missing nightly feature rows."""
    is_late = ~arrived_same_day()
    return (
        with_feature_date(events)
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            count_if(is_late).alias("late_events"),
            count_if(is_late & is_anomaly()).alias("late_anomalies"),
            bool_and(is_late).alias("is_missing"),
            F.max("event_received").alias("last_received"),
        )
        .groupBy("feature_date")
        .agg(
            count("*").alias("player_days"),
            count_if(col("late_events") > 0).alias("stale_player_days"),
            count_if("is_missing").alias("missing_player_days"),
            F.sum("late_events").alias("late_events"),
            F.sum("late_anomalies").alias("late_anomalies"),
            F.max("last_received").alias("last_received"),
        )
        .filter("late_events > 0")
    )


def risk_factor_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each player-day's risk into accuracy, reaction time, speed and anomaly factors."""
    return explain_risk(player_days(read_events(spark, data_dir)))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten highest-risk players for moderator review."""
    return build_review_queue(player_days(read_events(spark, data_dir)))


def risk_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players whose risk rose sharply since they last played, which may indicate a newly installed cheat."""
    return find_risk_jumps(player_days(read_events(spark, data_dir)))


def stale_feature_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature table dates that are worth backfilling because of late-arriving events."""
    return find_stale_days(read_events(spark, data_dir))
