"""Table-driven candidate rule sets, so that rules can be tested without a code change."""

import logging
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from matchlens.functions.columns import (
    any_of,
    first_match,
    record,
    sum_of,
    explode_structs,
)
from matchlens.functions.readings import readings
from matchlens.functions.rules import DEFAULT_RULES, COMPARATORS, Rule
from matchlens.operators.joins import look_up
from matchlens.plans.verdicts import session_verdicts
from matchlens.schemas import METRICS, SESSION_KEYS
from matchlens.sources.dataset import read_events, read_input, read_reviews
from matchlens.sources.folders import materialise

log = logging.getLogger(__name__)

_EVENT_COLUMNS = ("event_id", "event_time", "player_id")


def _is_valid_rule() -> Column:
    return col("metric").isin(*METRICS) & col("comparator").isin(*COMPARATORS)


def _breaches_threshold(max_col: str, min_col: str) -> Column:
    """Evaluate a rule joined to its metric's readings, using ``max_col`` for ``>`` and ``min_col`` for ``<``."""
    comparator = col("comparator")
    threshold = col("threshold")
    return ((comparator == ">") & (col(max_col) > threshold)) | (
        (comparator == "<") & (col(min_col) < threshold)
    )


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Find enabled rules that can never match because their metric or comparator is unknown."""
    return rules.filter(col("is_enabled") & ~_is_valid_rule())


def apply_rule_sets(
    events: DataFrame, rules: DataFrame, max_inlined: int = 100
) -> DataFrame:
    """Return one row per event and rule set that flags it, with the set's first matching rule.

    Up to ``max_inlined`` rules are inlined as expressions, so events are classified during the scan without a
    shuffle. Above that limit, all rules are joined to the events' readings. Invalid rules are logged and skipped.
    """
    for rule in find_invalid_rules(rules).toLocalIterator():
        log.warning(
            "rule %s of set %r never holds: %s %s",
            rule.rule_id,
            rule.rule_set,
            rule.metric,
            rule.comparator,
        )
    valid_rules = rules.filter(col("is_enabled") & _is_valid_rule())
    rule_rows = valid_rules.take(max_inlined + 1)
    findings = (
        _apply_rules_inline(events, rule_rows)
        if 0 < len(rule_rows) <= max_inlined
        else _apply_rules_by_join(events, valid_rules)
    )
    return findings.select("rule_set", *_EVENT_COLUMNS, "first.*", "rules_held")


def _apply_rules_inline(events: DataFrame, rules: list[Row]) -> DataFrame:
    predicates = {
        rule: Rule(
            rule.metric, rule.comparator, rule.threshold, rule.anomaly_type
        ).holds()
        for rule in rules
    }

    def build_finding(rule: Row) -> Column:
        return record(
            rule_id=lit(rule.rule_id).cast("long"),
            anomaly_type=rule.anomaly_type,
            metric=rule.metric,
            metric_value=col(rule.metric).cast("double"),
        )

    def evaluate_rule_set(rule_set: str, set_rules: list[Row]) -> Column:
        return record(
            rule_set=rule_set,
            first=first_match(
                (predicates[rule], build_finding(rule)) for rule in set_rules
            ),
            rules_held=sum_of(
                when(predicates[rule], 1).otherwise(0) for rule in set_rules
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (rule.rule_set, rule.rule_rank, rule.rule_id)
    )
    results = [
        evaluate_rule_set(name, list(group))
        for name, group in groupby(sorted_rules, key=lambda rule: rule.rule_set)
    ]
    return (
        events.filter(any_of(predicates.values()))
        .select(*_EVENT_COLUMNS, explode_structs(results))
        .filter("rules_held > 0")
    )


def _apply_rules_by_join(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each distinct combination of readings once, then join the findings back to the events."""
    keyed_events = events.withColumn("all_readings", struct(*METRICS))
    first_finding = min_by(
        struct("rule_id", "anomaly_type", "metric", "metric_value"),
        struct("rule_rank", "rule_id"),
    )
    findings = (
        readings(
            keyed_events.select("all_readings", *METRICS).distinct(), ["all_readings"]
        )
        .join(rules, "metric")
        .filter(_breaches_threshold("metric_value", "metric_value"))
        .groupBy("all_readings", "rule_set")
        .agg(first_finding.alias("first"), count("*").cast("int").alias("rules_held"))
    )
    return look_up(keyed_events, findings, ["all_readings"])


def reviewed_session_extremes(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` reading per reviewed session and metric, or nulls if there are none."""
    extremes = (
        record(
            metric=metric,
            lowest=F.min(metric).cast("double"),
            highest=F.max(metric).cast("double"),
        )
        for metric in METRICS
    )
    sessions = events.groupBy(*SESSION_KEYS).agg(array(*extremes).alias("extremes"))
    return sessions.join(session_verdicts(reviews), SESSION_KEYS).select(
        *SESSION_KEYS, "is_cheater", inline("extremes")
    )


def backtest_rule_sets(
    events: DataFrame, rules: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each rule set's confusion matrix on reviewed sessions. Built-in rules have a null ``rule_set``.

    A rule matches an event in a session if and only if it matches the session's minimum or maximum, so rules
    are joined to one row per session and metric instead of to every event.
    """
    extremes = materialise(reviewed_session_extremes(events, reviews))
    builtin_rules = (
        record(
            metric=rule.metric,
            comparator=rule.comparator,
            threshold=float(rule.threshold),
            is_enabled=True,
        )
        for rule in DEFAULT_RULES.rules
    )
    all_rules = rules.unionByName(
        rules.sparkSession.tvf.inline(array(*builtin_rules)), allowMissingColumns=True
    )
    flagged = (
        extremes.join(all_rules.filter("is_enabled"), "metric")
        .filter(_breaches_threshold("highest", "lowest"))
        .select("rule_set", "is_cheater", *SESSION_KEYS)
        .distinct()
    )
    true_positives = count_if("is_cheater")
    false_positives = count_if(~col("is_cheater"))
    total_cheaters, total_clean = (
        extremes.filter(col("metric") == METRICS[0])
        .agg(true_positives, false_positives)
        .first()
    )
    return (
        # Union in the rule set names so that sets that flag nothing still get a row.
        flagged.unionByName(all_rules.select("rule_set"), allowMissingColumns=True)
        .groupBy("rule_set")
        .agg(
            true_positives.alias("true_pos"),
            false_positives.alias("false_pos"),
            (total_cheaters - true_positives).alias("false_neg"),
            (total_clean - false_positives).alias("true_neg"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "flag_precision"
            ),
            try_divide(true_positives, lit(total_cheaters)).alias("flag_recall"),
        )
    )


def rule_set_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the stored events with each candidate rule set."""
    return apply_rule_sets(
        read_events(spark, data_dir), read_input(spark, data_dir, "detection_rules")
    )


def rule_set_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the built-in rules and each candidate set against moderator verdicts."""
    rules = read_input(spark, data_dir, "detection_rules")
    return backtest_rule_sets(
        read_events(spark, data_dir), rules, read_reviews(spark, data_dir)
    )
