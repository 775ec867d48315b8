"""Evaluation of rules and scores against moderator verdicts, and the impact of cheating on retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lead,
    lit,
    try_divide,
    when,
)

from matchlens.functions.columns import present
from matchlens.functions.readings import readings
from matchlens.functions.rules import DEFAULT_RULES, is_anomaly
from matchlens.functions.times import seconds_between
from matchlens.operators.joins import look_up
from matchlens.operators.ordered import OrderedGroups
from matchlens.plans.features import with_feature_date
from matchlens.plans.rule_sets import reviewed_session_extremes
from matchlens.plans.verdicts import labelled_player_days, session_verdicts
from matchlens.schemas import SESSION_KEYS
from matchlens.sources.dataset import read_events, read_reviews
from matchlens.sources.folders import materialise

RANKED_FEATURES = (
    "risk_score",
    "kd_ratio",
    "avg_accuracy",
    "avg_headshot_ratio",
    "max_movement_speed",
    "total_anomalies",
)


def _cumulative_label_counts(df: DataFrame, sort_key: Column) -> DataFrame:
    """Count cheater and clean rows per metric and ``sort_key``, with running counts and each metric's cheater total."""
    counts = materialise(
        df.groupBy("metric", sort_key.alias("position"))
        .agg(
            count_if("is_cheater").alias("cheaters"),
            count_if(~col("is_cheater")).alias("clean"),
        )
        .filter(present("position"))
    )
    return OrderedGroups.fit(counts, ["metric"], ["position"]).running_sums(
        counts,
        sums={
            "place": lit(1),
            "cheaters_so_far": col("cheaters"),
            "clean_so_far": col("clean"),
        },
        totals={"all_cheaters": col("cheaters")},
    )


def sweep_thresholds(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall per metric at every threshold that changes which sessions are flagged."""
    low_is_suspicious = col("metric").isin(
        [rule.metric for rule in DEFAULT_RULES.rules if rule.comparator == "<"]
    )
    most_suspicious_first = when(low_is_suspicious, col("lowest")).otherwise(
        -col("highest")
    )
    sort_key = col("position")
    true_positives = col("cheaters_so_far")
    false_positives = col("clean_so_far")
    return _cumulative_label_counts(
        reviewed_session_extremes(events, reviews), most_suspicious_first
    ).select(
        "metric",
        col("place").alias("cut_rank"),
        when(low_is_suspicious, sort_key).otherwise(0 - sort_key).alias("cut_value"),
        true_positives.alias("cheaters_caught"),
        false_positives.alias("clean_caught"),
        (true_positives / (true_positives + false_positives)).alias("flag_precision"),
        try_divide(true_positives, "all_cheaters").alias("flag_recall"),
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each ``metric``.

    AUC is the probability that a cheater's ``metric_value`` exceeds a clean player's, with ties counting half.
    Pairs are counted using running totals over the distinct values, rounded to nine decimal places.
    """
    positives = F.sum("cheaters")
    negatives = F.sum("clean")
    u_statistic = F.sum(col("cheaters") * (col("clean_so_far") - col("clean") / 2))
    auc = try_divide(u_statistic, positives.cast("double") * negatives)
    by_metric = _cumulative_label_counts(scores, F.round("metric_value", 9)).groupBy(
        "metric"
    )
    return by_metric.agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )


def rank_features(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each feature in ``RANKED_FEATURES`` on the labelled player-days."""
    auc_scores = area_under_roc(
        readings(labelled_player_days(events, reviews), ["is_cheater"], RANKED_FEATURES)
    )
    features = events.sparkSession.tvf.explode(lit(list(RANKED_FEATURES))).toDF(
        "metric"
    )
    joined = features.join(auc_scores, "metric", "left").fillna(
        0, ["positives", "negatives"]
    )
    return joined.withColumnRenamed("metric", "feature")


def measure_detection_latency(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the elapsed time and event count before a rule first flagged each confirmed cheating session."""
    arrivals = events.select(
        *SESSION_KEYS, "event_id", "event_received", is_anomaly().alias("is_anomaly")
    )
    cheater_sessions = (
        session_verdicts(reviews)
        .filter("is_cheater")
        .select(*SESSION_KEYS, "cheat_type")
    )
    cheater_events = materialise(look_up(arrivals, cheater_sessions, SESSION_KEYS))
    received = col("event_received")
    session_times = cheater_events.groupBy(*SESSION_KEYS).agg(
        F.min(received).alias("first_received"),
        F.min(when(col("is_anomaly"), received)).alias("first_flagged"),
    )
    is_before_flag = isnull("first_flagged") | (received < col("first_flagged"))
    return (
        look_up(cheater_events, session_times, SESSION_KEYS)
        .withColumn(
            "latency_seconds", seconds_between("first_received", "first_flagged")
        )
        .groupBy(
            *SESSION_KEYS,
            "cheat_type",
            "first_received",
            "first_flagged",
            "latency_seconds"
        )
        .agg(
            count_distinct(when(is_before_flag, col("event_id"))).alias("events_before")
        )
    )


def measure_return_rates(
    events: DataFrame, reviews: DataFrame, within_days: int = 3
) -> DataFrame:
    """Compute the daily share of players who return within ``within_days``, split by exposure to a confirmed cheater."""
    rosters = (
        with_feature_date(events)
        .filter(present("player_id"))
        .select("feature_date", "match_id", *SESSION_KEYS)
        .distinct()
    )
    cheater_sessions = (
        session_verdicts(reviews).filter("is_cheater").select(*SESSION_KEYS)
    )
    # The min and max cheater ids are enough to tell whether a match had a cheater other than a given player.
    cheater_matches = (
        look_up(rosters, cheater_sessions, SESSION_KEYS, "semi")
        .groupBy("match_id")
        .agg(
            F.min("player_id").alias("least_cheater"),
            F.max("player_id").alias("greatest_cheater"),
        )
    )
    player_id = col("player_id")
    is_exposed = present("match_id") & (
        (col("least_cheater") != player_id) | (col("greatest_cheater") != player_id)
    )
    next_active_date = lead("activity_date").over(
        Window.partitionBy("player_id").orderBy("activity_date")
    )
    return (
        look_up(rosters, cheater_matches, ["match_id"], "left")
        .groupBy("player_id", col("feature_date").alias("activity_date"))
        .agg((count_if(is_exposed) > 0).alias("exposed"))
        .withColumn(
            "returned", datediff(next_active_date, "activity_date") <= within_days
        )
        .groupBy("activity_date", "exposed")
        .agg(
            count("*").alias("players"), count_if("returned").alias("returned_players")
        )
        .withColumn("return_rate", col("returned_players") / col("players"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision and recall at every possible threshold of each rule metric, for tuning the rules."""
    return sweep_thresholds(read_events(spark, data_dir), read_reviews(spark, data_dir))


def risk_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the risk score and individual features separate confirmed cheaters from cleared players."""
    return rank_features(read_events(spark, data_dir), read_reviews(spark, data_dir))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quickly the rules flagged each session that was later confirmed as cheating."""
    return measure_detection_latency(
        read_events(spark, data_dir), read_reviews(spark, data_dir)
    )


def cheater_exposure_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention between players who shared a match with a confirmed cheater and those who did not."""
    return measure_return_rates(
        read_events(spark, data_dir), read_reviews(spark, data_dir)
    )
