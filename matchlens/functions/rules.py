"""Threshold rules that flag anomalous events and classify them by type and severity."""

import operator
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from matchlens.functions.columns import any_of, first_match, is_true, reusable
from matchlens.schemas import METRICS

COMPARATORS = {">": operator.gt, "<": operator.lt}


@dataclass(frozen=True)
class Rule:
    """A strict threshold on one metric. ``label`` and ``unit`` are used to format the anomaly reason."""

    metric: str
    comparator: str
    threshold: float
    anomaly_type: str
    label: str = ""
    unit: str = ""

    def __post_init__(self) -> None:
        if self.metric not in METRICS or self.comparator not in COMPARATORS:
            raise ValueError(
                f"cannot evaluate the rule {self.metric} {self.comparator} {self.threshold}"
            )

    def broken_by(self, value: Column) -> Column:
        """Return whether ``value`` violates the threshold, or null if ``value`` is null."""
        return COMPARATORS[self.comparator](value, self.threshold)

    @reusable
    def holds(self) -> Column:
        """Return true for events that violate the rule."""
        return self.broken_by(col(self.metric))

    def reason(self) -> Column:
        """The offending reading as text, such as ``speed=16.0m/s``."""
        return concat(
            lit(f"{self.label or self.metric}="),
            col(self.metric).cast("string"),
            lit(self.unit),
        )


@dataclass(frozen=True)
class Severity:
    """A severity level that applies when an anomaly exceeds either threshold."""

    name: str
    accuracy: float
    movement_speed: float

    def reached(self) -> Column:
        """Return true for events at or above this severity level."""
        return (col("accuracy") > self.accuracy) | (
            col("movement_speed") > self.movement_speed
        )


@dataclass(frozen=True)
class RuleBook:
    """Rules in evaluation order, and severity levels from highest to lowest."""

    rules: tuple[Rule, ...]
    severities: tuple[Severity, ...]
    lowest_severity: str = "medium"

    def with_thresholds(self, **thresholds: float) -> "RuleBook":
        """Return a copy with the rule thresholds overridden for the given metrics."""
        unknown_metrics = thresholds.keys() - {rule.metric for rule in self.rules}
        if unknown_metrics:
            raise ValueError(f"no rule looks at {', '.join(sorted(unknown_metrics))}")
        rules = (
            replace(rule, threshold=thresholds.get(rule.metric, rule.threshold))
            for rule in self.rules
        )
        return replace(self, rules=tuple(rules))

    @reusable
    def any_holds(self) -> Column:
        """Return a filter for anomalous events that supports predicate pushdown."""
        return any_of(rule.holds() for rule in self.rules)

    @reusable
    def anomaly_type(self) -> Column:
        """Return the anomaly type of the first violated rule."""
        return first_match((rule.holds(), rule.anomaly_type) for rule in self.rules)

    @reusable
    def anomaly_reason(self) -> Column:
        """Return the formatted metric value for the first violated rule."""
        return first_match((rule.holds(), rule.reason()) for rule in self.rules)

    @reusable
    def severity(self) -> Column:
        """Return the highest severity level reached, regardless of which rule flagged the event."""
        return first_match(
            ((level.reached(), level.name) for level in self.severities),
            self.lowest_severity,
        )


# Default thresholds for plausible human play, and severity levels for violations.
DEFAULT_RULES = RuleBook(
    rules=(
        Rule("accuracy", ">", 0.85, "aimbot", "accuracy"),
        Rule("reaction_time_ms", "<", 100, "aimbot", "reaction_time", "ms"),
        Rule("movement_speed", ">", 15.0, "speedhack", "speed", "m/s"),
        Rule("headshot_ratio", ">", 0.6, "aimbot", "headshot_ratio"),
        Rule("view_angle_change", ">", 90.0, "aimbot", "view_snap", "deg"),
    ),
    severities=(
        Severity("critical", accuracy=0.95, movement_speed=30.0),
        Severity("high", accuracy=0.90, movement_speed=20.0),
    ),
)


@reusable
def is_anomaly(rules: RuleBook = DEFAULT_RULES) -> Column:
    """Return whether an event violates any rule. The result is never null."""
    return is_true(rules.any_holds())
