"""Approximate active player counts from stored HyperLogLog sketches, so reports avoid rescanning events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from matchlens.functions.columns import present
from matchlens.functions.rules import is_anomaly
from matchlens.functions.times import ALL_DAYS, DayRange, utc_day
from matchlens.sources.dataset import read_events
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import ByDate, Table

ACTIVITY_SKETCHES = {"activity_date": "date", "players": "binary", "flagged": "binary"}

# HyperLogLog with 2**15 registers takes at most 32 KB and has a standard error near 0.6%.
_HLL_LG_CONFIG_K = 15
_DAYS_PER_WEEK = 7


def write_activity_sketches(lakehouse: Lakehouse, days: DayRange = ALL_DAYS) -> Table:
    """Write daily HLL sketches of active and flagged players, and return the sketch table."""
    table = lakehouse.table(
        "silver", "activity_sketches", ACTIVITY_SKETCHES, ByDate("activity_date")
    ).create()
    # Hash the IDs because the sketch ignores empty strings.
    player_hash = xxhash64("player_id")
    table.replace(
        lakehouse.read_events(days)
        .filter(present("player_id", "event_time"))
        .groupBy(utc_day("event_time").alias("activity_date"))
        .agg(
            hll_sketch_agg(player_hash, _HLL_LG_CONFIG_K).alias("players"),
            hll_sketch_agg(when(is_anomaly(), player_hash), _HLL_LG_CONFIG_K).alias(
                "flagged"
            ),
        )
    )
    return table


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active and flagged players for each stored day and its trailing seven-day window."""

    def estimate_distinct(sketch_col: str, window_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < window_days, col(sketch_col)))
        )

    return (
        sketches.withColumn("age", explode(lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(date_add("activity_date", "age").alias("activity_date"))
        .agg(
            estimate_distinct("players", 1).alias("daily_players"),
            estimate_distinct("players", _DAYS_PER_WEEK).alias("weekly_players"),
            estimate_distinct("flagged", 1).alias("daily_flagged"),
            estimate_distinct("flagged", _DAYS_PER_WEEK).alias("weekly_flagged"),
        )
        .filter("daily_players > 0")
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and trailing-week counts of active and flagged players."""
    lakehouse = Lakehouse.scratch(spark, read_events(spark, data_dir))
    return estimate_active_players(write_activity_sketches(lakehouse).read())
