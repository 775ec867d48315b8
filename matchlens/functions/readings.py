"""Helpers for rule metrics: unpivoting, range validation and partial aggregates for means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from matchlens.functions.columns import present, reusable, stack_columns
from matchlens.schemas import METRICS

# Maximum values a working client can report; anything higher is bad data, not evidence of cheating.
_MAX_PLAUSIBLE_VALUES = {
    "accuracy": 1,
    "reaction_time_ms": 2000,
    "movement_speed": 100,
    "headshot_ratio": 1,
    "view_angle_change": 180,
}


def readings(
    events: DataFrame, id_cols: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot metrics into rows of ``id_cols``, ``metric`` and ``metric_value``, dropping null metric values."""
    metric_cols = {metric: col(metric).cast("double") for metric in metrics}
    return events.select(
        *id_cols, stack_columns(metric_cols, "metric", "metric_value")
    ).filter(present("metric_value"))


@reusable
def plausible(metric: str) -> Column:
    """Return the metric's value, or null if it is out of range."""
    value = col(metric)
    return when(value.between(0, _MAX_PLAUSIBLE_VALUES[metric]), value)


def partial_mean_aggs(metrics: Sequence[str]) -> dict[str, Column]:
    """Build sum and count aggregates for each metric. Unlike means, these are additive across groups."""
    sums = {f"sum_{metric}": F.sum(col(metric).cast("double")) for metric in metrics}
    return sums | {f"count_{metric}": count(metric) for metric in metrics}


def merge_partial_means(metrics: Sequence[str]) -> dict[str, Column]:
    """Build aggregates that merge ``partial_mean_aggs`` results into ``avg_<metric>``."""
    return {
        f"avg_{metric}": try_divide(F.sum(f"sum_{metric}"), F.sum(f"count_{metric}"))
        for metric in metrics
    }
