"""Discover cheat types that neither the rules nor the moderators have identified yet.

Rules evaluate single events, so they miss cheats that stay just under every threshold or misreport their speed.
These still differ from cleared players at session level, in their means, variances or impossible moves.
"""

from collections.abc import Iterator
from decimal import ROUND_CEILING, ROUND_FLOOR, Context

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_distinct,
    array_join,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    flatten,
    mode,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from matchlens.functions.columns import alias_columns, record
from matchlens.functions.readings import plausible
from matchlens.functions.rules import DEFAULT_RULES, is_anomaly
from matchlens.plans.sessions import find_impossible_moves, filter_session_events
from matchlens.plans.verdicts import session_verdicts
from matchlens.schemas import METRICS, SESSION_KEYS
from matchlens.sources.dataset import read_events, read_reviews
from matchlens.sources.folders import materialise

_REVIEW_STATUSES = ("unseen", "cleared", "confirmed")
_TRAITS_TYPE = "array<struct<strength: double, condition: string>>"


def compute_session_signals(
    events: DataFrame, reviews: DataFrame, min_events: int = 8
) -> DataFrame:
    """Compute signals for each session that no rule flags. Standard deviations are null below ``min_events`` events.

    ``standing`` is the review status: 'cleared', 'confirmed' (possibly with a ``cheat_type``) or 'unseen' (no verdict).
    """
    has_min_events = F.count("*") >= min_events
    signals = {
        **{f"avg_{metric}": avg(plausible(metric)) for metric in METRICS},
        **{
            f"sd_{metric}": when(has_min_events, stddev_samp(plausible(metric)))
            for metric in METRICS
        },
        "avg_damage_dealt": avg("damage_dealt"),
    }
    impossible_move_counts = (
        find_impossible_moves(events)
        .groupBy(*SESSION_KEYS)
        .agg(F.count("*").alias("leaps"))
    )
    impossible_move_share = (zeroifnull("leaps") / col("events")).alias(
        "impossible_move_share"
    )
    review_status = (
        when(col("is_cheater"), "confirmed")
        .when(~col("is_cheater"), "cleared")
        .otherwise("unseen")
    )
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEYS)
        .agg(
            *alias_columns(signals),
            F.count("*").alias("events"),
            bool_or(is_anomaly()).alias("is_flagged"),
        )
        .filter(~col("is_flagged"))
        .join(impossible_move_counts, SESSION_KEYS, "left")
        .join(session_verdicts(reviews), SESSION_KEYS, "left")
        .select(
            *SESSION_KEYS,
            review_status.alias("standing"),
            "cheat_type",
            *signals,
            impossible_move_share,
        )
    )


def propose_rules(
    sessions: DataFrame,
    tail_fraction: float = 0.02,
    min_players: int = 2,
    min_lift: float = 1.5,
) -> DataFrame:
    """Propose one rule per recurring anomalous pattern in the unreviewed sessions from ``compute_session_signals``.

    A trait is a signal beyond the ``tail_fraction`` tail quantile of cleared sessions, and a session's pattern is
    its one or two strongest traits. ``proposed_rule`` expresses the pattern as a filter on the signals. A rule is
    proposed if at least ``min_players`` players have that pattern and its ``unseen_sessions`` count is at least
    ``min_lift`` times the ``expected_sessions`` from clean play. ``resembles`` is the most common cheat type among
    the confirmed sessions it matches; null means that moderators have not labelled anything similar.
    """
    signals = sessions.drop(*SESSION_KEYS, "standing", "cheat_type").columns
    has_status = {name: col("standing") == name for name in _REVIEW_STATUSES}
    status_counts = {
        name: count_if(condition) for name, condition in has_status.items()
    }
    signal_stats = {
        name: _baseline_stats(when(has_status["cleared"], col(name)), tail_fraction)
        for name in signals
    }
    baseline = sessions.agg(*alias_columns(signal_stats | status_counts)).first()

    traits = array(
        *(trait for name in signals for trait in _build_traits(name, baseline[name]))
    ).cast(_TRAITS_TYPE)
    ranked_conditions = sort_array(
        F.filter(traits, lambda trait: trait["strength"] > 0), asc=False
    )["condition"]
    is_representative = has_status["unseen"] & (
        col("proposed_rule") == _format_rule(F.slice("traits", 1, 2))
    )
    # Smooth with a pseudocount of 0.5 so that a rule with no false positives so far is not treated as perfect.
    expected = (status_counts["cleared"] + 0.5) * (
        baseline.unseen / (baseline.cleared + 1)
    )
    example = F.min(when(is_representative, struct(*SESSION_KEYS)))
    return (
        sessions.withColumn("traits", ranked_conditions)
        .withColumn("proposed_rule", explode(_candidate_rules("traits")))
        .groupBy("proposed_rule")
        .agg(
            count_distinct(when(is_representative, col("player_id"))).alias("players"),
            *(count.alias(f"{name}_sessions") for name, count in status_counts.items()),
            expected.alias("expected_sessions"),
            try_divide(status_counts["unseen"], expected).alias("lift"),
            mode(
                when(has_status["confirmed"], col("cheat_type")), deterministic=True
            ).alias("resembles"),
            *(example[name].alias(f"example_{name}") for name in SESSION_KEYS),
        )
        .filter((col("players") >= min_players) & (col("lift") >= min_lift))
    )


def _baseline_stats(signal: Column, tail_fraction: float) -> Column:
    return record(
        limits=approx_percentile(signal, [tail_fraction, 1 - tail_fraction]),
        spread=stddev_pop(signal),
    )


def _suspicious_directions(signal: str) -> str:
    """Return the comparators for the directions in which a signal is suspicious.

    A mean is suspicious only in the direction that benefits the player. A standard deviation is suspicious in both:
    scripts have low variance and toggled cheats have high variance.
    """
    comparators = {
        f"avg_{rule.metric}": rule.comparator for rule in DEFAULT_RULES.rules
    }
    return "<>" if signal.startswith("sd_") else comparators.get(signal, ">")


def _build_traits(signal: str, baseline: Row) -> Iterator[Column]:
    """Yield each suspicious direction's condition and the distance past its threshold in standard deviations."""
    for comparator in _suspicious_directions(signal) if baseline.limits else "":
        # Round thresholds away from the baseline range so that rounding cannot introduce false positives.
        limit, rounding = (
            (baseline.limits[0], ROUND_FLOOR)
            if comparator == "<"
            else (baseline.limits[1], ROUND_CEILING)
        )
        threshold = float(
            Context(prec=4, rounding=rounding).create_decimal(repr(limit))
        )
        excess = (
            threshold - col(signal) if comparator == "<" else col(signal) - threshold
        )
        yield record(
            strength=excess / (baseline.spread or 1.0),
            condition=f"{signal} {comparator} {threshold}",
        )


def _format_rule(conditions: Column) -> Column:
    return array_join(sort_array(array_distinct(conditions)), " AND ")


def _candidate_rules(traits_col: str) -> Column:
    """Build all rules made of one or two of a session's traits. A session has at most one trait per signal."""

    def pair_with_prefix(trait: Column, index: Column) -> Column:
        return transform(
            F.slice(traits_col, 1, index + 1),
            lambda other: _format_rule(array(trait, other)),
        )

    return flatten(transform(traits_col, pair_with_prefix))


def novel_cheat_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose session-level rules for recurring anomalous behaviour in unflagged, unreviewed sessions."""
    return propose_rules(
        materialise(
            compute_session_signals(
                read_events(spark, data_dir), read_reviews(spark, data_dir)
            )
        )
    )
