"""Skill anomalies relative to a player's own history or rank tier.

Events within a session are highly correlated, so each session is one observation, using its mean accuracy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from matchlens.functions.columns import present
from matchlens.functions.readings import plausible
from matchlens.operators.joins import look_up
from matchlens.operators.ordered import OrderedGroups
from matchlens.operators.ranking import first_row_per_key
from matchlens.plans.profiles import join_profiles_as_of
from matchlens.plans.sessions import filter_session_events
from matchlens.schemas import SESSION_KEYS
from matchlens.sources.dataset import read_events, read_profile_changes
from matchlens.sources.folders import materialise


def session_accuracies(events: DataFrame) -> DataFrame:
    """Return each session's mean plausible ``accuracy`` and its ``first_received`` time, which clients cannot spoof."""
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("event_received").alias("first_received"),
            avg(plausible("accuracy")).alias("accuracy"),
        )
        .filter(present("accuracy"))
    )


def find_change_points(
    events: DataFrame, min_sessions: int = 2, min_increase: float = 0.1
) -> DataFrame:
    """Find each player's change point, if any: the session starting a sustained accuracy gain above ``min_increase``.

    Among splits with at least ``min_sessions`` on each side, select the largest increase relative to its
    standard error. This is the peak of the CUSUM statistic and requires only running sums. One outlier
    session can inflate the mean, so most later sessions, including the last, must also show the increase.
    """
    sessions = materialise(session_accuracies(events))
    one, accuracy = lit(1), col("accuracy")
    cumulative = OrderedGroups.fit(
        sessions, ["player_id"], ["first_received", "session_id"]
    ).running_sums(
        sessions,
        sums={"place": one, "so_far": accuracy},
        totals={"sessions": one, "total": accuracy},
    )
    count_before = col("place") - 1
    sum_before = col("so_far") - accuracy
    count_after = col("sessions") - count_before
    splits = cumulative.filter(least(count_before, count_after) >= min_sessions).select(
        *SESSION_KEYS,
        "first_received",
        count_before.alias("sessions_before"),
        count_after.alias("sessions_after"),
        try_divide(sum_before, count_before).alias("accuracy_before"),
        ((col("total") - sum_before) / count_after).alias("accuracy_after"),
    )
    increase = col("accuracy_after") - col("accuracy_before")
    cusum_score = increase / sqrt(
        1 / col("sessions_before") + 1 / col("sessions_after")
    )
    best_splits = first_row_per_key(
        splits, ["player_id"], [F.round(cusum_score, 9).desc(), "sessions_before"]
    )
    joined = look_up(
        sessions.toDF("player_id", "played", "played_at", "accuracy"),
        best_splits,
        ["player_id"],
    )
    sort_key = struct(
        col("played_at").alias("first_received"), col("played").alias("session_id")
    )
    is_improved = F.round(accuracy - col("accuracy_before"), 9) > min_increase
    is_sustained = (2 * count_if(is_improved) > count("*")) & max_by(
        is_improved, sort_key
    )
    return (
        joined.filter(
            (F.round(increase, 9) > min_increase)
            & (sort_key >= struct("first_received", "session_id"))
        )
        .groupBy(*best_splits.columns)
        .agg(is_sustained.alias("has_lasted"))
        .filter("has_lasted")
        .drop("has_lasted")
    )


def find_tier_outliers(
    events: DataFrame, changes: DataFrame, threshold: float = 2.5
) -> DataFrame:
    """Find players whose accuracy z-score exceeds ``threshold`` within their rank tier as of each session."""
    sessions = join_profiles_as_of(
        session_accuracies(events).withColumnRenamed("first_received", "event_time"),
        changes,
    )
    player_stats = materialise(
        sessions.filter(present("rank_tier"))
        .groupBy("player_id", "rank_tier")
        .agg(count("*").alias("sessions"), avg("accuracy").alias("accuracy"))
    )
    tier_stats = player_stats.groupBy("rank_tier").agg(
        count("*").alias("tier_players"),
        avg("accuracy").alias("tier_accuracy"),
        stddev_samp(F.round("accuracy", 12)).alias("spread"),
    )
    z_score = try_divide(col("accuracy") - col("tier_accuracy"), "spread")
    return (
        look_up(player_stats, tier_stats, ["rank_tier"])
        .withColumn("z_score", z_score)
        .filter(z_score > threshold)
        .drop("spread")
    )


def skill_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained increases in a player's accuracy, a sign of a new cheat or a change of account owner."""
    return find_change_points(read_events(spark, data_dir))


def rank_tier_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who far outperform their rank tier, such as cheaters or veterans on a new account."""
    return find_tier_outliers(
        read_events(spark, data_dir), read_profile_changes(spark, data_dir)
    )
