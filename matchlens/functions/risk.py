"""Risk scoring: the deviation of a player's mean metrics from baseline, plus a fixed weight per anomaly."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from matchlens.functions.columns import reusable, sum_of

# The score is computed from these metrics' `avg_<metric>` columns and `total_anomalies`.
RISK_METRICS = ("accuracy", "reaction_time_ms", "movement_speed")

_RISK_PER_ANOMALY = 0.1
_RISK_PER_STEP = 0.2


def risk_terms() -> dict[str, Column]:
    """Return the terms of the linear risk score, keyed by name."""
    return {
        "accuracy": 2 * (col("avg_accuracy") - 0.5),
        "reaction": 0.2 - col("avg_reaction_time_ms") / 1000,
        "speed": (col("avg_movement_speed") - 5) / 25,
        "anomalies": _RISK_PER_ANOMALY * col("total_anomalies"),
    }


@reusable
def risk_score() -> Column:
    """Sum the risk terms without clamping; null if any mean is null. Legitimate players usually score below zero."""
    return sum_of(risk_terms().values())


def risk_factors() -> dict[str, Column]:
    """Return risk factors for the score's inputs. Each metric's factor is zero until its mean crosses a threshold."""
    return {
        "accuracy_part": _excess_risk(col("avg_accuracy") - 0.7, step=0.1),
        "reaction_part": _excess_risk(150 - col("avg_reaction_time_ms"), step=50),
        "speed_part": _excess_risk(col("avg_movement_speed") - 10, step=5),
        "anomaly_part": _RISK_PER_ANOMALY * col("total_anomalies"),
    }


def risk_sort_key() -> Column:
    """Round ``risk_score`` to nine decimals for sorting, so floating-point summation order does not affect ranks."""
    return F.round("risk_score", 9)


def _excess_risk(excess: Column, step: float) -> Column:
    return when(excess < 0, 0.0).otherwise(_RISK_PER_STEP * excess / step)
