"""Lightweight summaries of event volume per player and of metric distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    desc,
    get,
    lit,
    posexplode,
)

from matchlens.functions.columns import present, record, explode_structs
from matchlens.functions.times import utc_day
from matchlens.operators.ranking import top_n_per_key
from matchlens.schemas import METRICS
from matchlens.sources.dataset import read_events

# Bounds the quantile sketch's rank error at 1/5000 of the group's value count.
_SKETCH_ACCURACY = 5000


def estimate_quantiles(
    events: DataFrame, permilles: Sequence[int] = (10, 50, 500, 950, 990)
) -> DataFrame:
    """Estimate the quantiles of each metric per weapon, using mergeable sketches built in a single pass."""
    probabilities = [permille / 1000 for permille in permilles]
    sketches = (
        record(
            metric=metric,
            value_count=count(metric),
            estimates=approx_percentile(
                col(metric).cast("double"), probabilities, _SKETCH_ACCURACY
            ),
        )
        for metric in METRICS
    )
    permille = get(lit(list(permilles)), "index")
    return (
        events.groupBy("weapon_id")
        .agg(explode_structs(sketches))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select(
            "metric", "weapon_id", permille.alias("permille"), "value_count", "estimate"
        )
    )


def find_heavy_senders(events: DataFrame, k: int = 500) -> DataFrame:
    """Find the heavy hitters: players who sent at least ``1 / k`` of a day's events.

    At most ``k`` players qualify per day, so each task emits only its top ``k``. The counts are exact,
    since partial aggregation by player before the shuffle costs no more than a sketch would.
    """
    player_counts = (
        events.filter(present("player_id"))
        .groupBy(utc_day("event_received").alias("received_date"), "player_id")
        .agg(count("*").alias("estimated_events"))
    )
    daily_totals = player_counts.groupBy("received_date").agg(
        F.sum("estimated_events").alias("day_events")
    )
    top_senders = top_n_per_key(
        player_counts, ["received_date"], [desc("estimated_events")], k
    ).drop("place")
    return top_senders.join(daily_totals, "received_date").filter(
        col("estimated_events") * k >= col("day_events")
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each metric per weapon, for comparison with rule thresholds."""
    return estimate_quantiles(read_events(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that send at least 0.2% of a day's events, such as flooding clients and shared logins."""
    return find_heavy_senders(read_events(spark, data_dir))
