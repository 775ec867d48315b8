"""Moderator verdicts on sessions, and the player labels and review metrics derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    sqrt,
    struct,
    try_divide,
    when,
)

from matchlens.functions.columns import present
from matchlens.functions.rules import DEFAULT_RULES, is_anomaly
from matchlens.functions.times import seconds_between, utc_day
from matchlens.operators.ranking import latest
from matchlens.plans.features import with_feature_date, player_days
from matchlens.schemas import PLAYER_DAY_KEYS, SESSION_KEYS
from matchlens.sources.dataset import read_events, read_reviews


def session_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a non-null verdict for each session."""
    latest_reviews = latest(
        reviews.filter(present("is_cheater")),
        SESSION_KEYS,
        ["reviewed_at", "review_id"],
    )
    return latest_reviews.select(
        *SESSION_KEYS, "is_cheater", "cheat_type", "reviewed_at"
    )


def get_confirmed_cheaters(reviews: DataFrame) -> DataFrame:
    """Return the players with a current cheating verdict, and the time of their earliest such verdict."""
    cheating_verdicts = session_verdicts(reviews).filter("is_cheater")
    return cheating_verdicts.groupBy("player_id").agg(
        F.min("reviewed_at").alias("convicted_at")
    )


def labelled_player_days(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the player-days that have a session verdict, labelled ``is_cheater`` if any verdict confirms cheating."""
    labels = (
        with_feature_date(events)
        .select("feature_date", *SESSION_KEYS)
        .distinct()
        .join(session_verdicts(reviews), SESSION_KEYS)
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(bool_or("is_cheater").alias("is_cheater"))
    )
    return player_days(events).join(labels, PLAYER_DAY_KEYS)


def summarise_repeat_reviews(reviews: DataFrame) -> DataFrame:
    """Summarise total, re-reviewed and overturned sessions by initial verdict and cheat type."""
    decision = struct("reviewed_at", "review_id", "is_cheater", "cheat_type")
    is_overturned = col("first.is_cheater") != col("last.is_cheater")
    elapsed_hours = seconds_between("first.reviewed_at", "last.reviewed_at") / 3600
    return (
        reviews.filter(present("is_cheater"))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min(decision).alias("first"),
            F.max(decision).alias("last"),
            count("*").alias("decisions"),
        )
        .groupBy(
            col("first.is_cheater").alias("first_verdict"),
            col("first.cheat_type").alias("first_cheat_type"),
        )
        .agg(
            count("*").alias("sessions"),
            count_if(col("decisions") > 1).alias("decided_again"),
            count_if(is_overturned).alias("overturned"),
            avg(when(is_overturned, elapsed_hours)).alias("avg_hours_to_overturn"),
        )
        .withColumn("overturn_rate", try_divide("overturned", "decided_again"))
    )


def measure_backlog(
    events: DataFrame, reviews: DataFrame, min_urgent_anomalies: int = 3
) -> DataFrame:
    """Count sessions by review status and date first flagged. Pending sessions with many anomalies are urgent."""
    is_pending = isnull("is_cheater")
    return (
        events.filter(DEFAULT_RULES.any_holds() & present(*SESSION_KEYS))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("event_received").alias("first_flagged"),
            count("*").alias("anomalies"),
        )
        .join(session_verdicts(reviews), SESSION_KEYS, "left")
        .groupBy(utc_day("first_flagged").alias("flagged_date"))
        .agg(
            count("*").alias("flagged_sessions"),
            count_if("is_cheater").alias("confirmed_sessions"),
            count_if(~col("is_cheater")).alias("cleared_sessions"),
            count_if(is_pending).alias("waiting_sessions"),
            count_if(is_pending & (col("anomalies") >= min_urgent_anomalies)).alias(
                "urgent_sessions"
            ),
            avg(seconds_between("first_flagged", "reviewed_at") / 3600).alias(
                "avg_hours_to_verdict"
            ),
        )
    )


def estimate_prevalence(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate the share of cheating sessions and its standard error, by the date each session was first received.

    Moderators oversample flagged sessions, so the estimate is stratified by flag status, with each stratum weighted
    by its share of the day's sessions. The estimate is null for a day on which any stratum has no verdicts.
    """
    stratum_size = col("sessions")
    cheat_rate = try_divide("confirmed", "judged")
    variance = try_divide(
        stratum_size.cast("double") ** 2 * cheat_rate * (1 - cheat_rate), "judged"
    )
    all_strata_reviewed = F.min("judged") > 0
    return (
        events.filter(present(*SESSION_KEYS))
        .groupBy(*SESSION_KEYS)
        .agg(
            utc_day(F.min("event_received")).alias("start_date"),
            bool_or(is_anomaly()).alias("is_flagged"),
        )
        .join(session_verdicts(reviews), SESSION_KEYS, "left")
        .groupBy("start_date", "is_flagged")
        .agg(
            count("*").alias("sessions"),
            count("is_cheater").alias("judged"),
            count_if("is_cheater").alias("confirmed"),
        )
        .groupBy("start_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("sessions", "judged", "confirmed")),
            when(
                all_strata_reviewed,
                F.sum(stratum_size * cheat_rate) / F.sum(stratum_size),
            ).alias("estimated_share"),
            when(
                all_strata_reviewed, sqrt(F.sum(variance)) / F.sum(stratum_size)
            ).alias("standard_error"),
        )
    )


def cheat_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily share of cheating sessions, corrected for the review bias towards flagged sessions."""
    return estimate_prevalence(
        read_events(spark, data_dir), read_reviews(spark, data_dir)
    )


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the moderation backlog as daily counts of resolved and pending flagged sessions."""
    return measure_backlog(read_events(spark, data_dir), read_reviews(spark, data_dir))


def verdict_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each type of verdict is overturned on re-review, as a measure of label reliability."""
    return summarise_repeat_reviews(read_reviews(spark, data_dir))
