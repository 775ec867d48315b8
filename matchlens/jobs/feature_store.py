"""Jobs that publish model features: trailing-week aggregates and each player's latest daily features for serving."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlens.functions.columns import present
from matchlens.functions.risk import RISK_METRICS
from matchlens.functions.times import ALL_DAYS, DayRange
from matchlens.operators.ranking import latest
from matchlens.plans.feature_store import WEEKLY_FEATURES_SCHEMA, weekly_features
from matchlens.plans.features import player_days
from matchlens.schemas import PLAYER_FEATURES_SCHEMA, subset_schema
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import materialise
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import ByDate, Table

SERVED_FEATURES = subset_schema(
    PLAYER_FEATURES_SCHEMA,
    "player_id",
    "feature_date",
    "total_events",
    "total_anomalies",
    "kd_ratio",
    *(f"avg_{metric}" for metric in RISK_METRICS),
    "risk_score",
)


def weekly_table(lakehouse: Lakehouse) -> Table:
    """Return the trailing-week feature table, which has one row per player and active day."""
    return lakehouse.table(
        "silver",
        "player_features_weekly",
        WEEKLY_FEATURES_SCHEMA,
        ByDate("feature_date"),
    )


def write_weekly_features(lakehouse: Lakehouse, days: DayRange = ALL_DAYS) -> Table:
    """Write trailing-week features for the players active on ``days``, and return the weekly table."""
    lookback_range = DayRange(days.first and days.first - timedelta(days=6), days.last)
    features = weekly_features(lakehouse.read_events(lookback_range)).filter(
        days.holds_date("feature_date")
    )
    table = weekly_table(lakehouse).create()
    table.replace(features)
    return table


def serving_table(lakehouse: Lakehouse) -> Table:
    """Return the serving table, which holds the latest published feature row for each player."""
    return lakehouse.table(
        "silver", "player_features_latest", SERVED_FEATURES, lakehouse.by_player()
    )


def publish_latest(lakehouse: Lakehouse, features: DataFrame) -> None:
    """Upsert daily features into the serving table. A row is replaced only by one with the same or a later date."""
    updates = features.filter(present("player_id")).select(
        *SERVED_FEATURES, lit(True).alias("is_new")
    )

    def merge_latest(existing_rows: DataFrame) -> DataFrame:
        combined = existing_rows.withColumn("is_new", lit(False)).unionByName(updates)
        return latest(combined, ["player_id"], ["feature_date", "is_new"])

    serving_table(lakehouse).create().merge(updates, merge_latest)


def publish_features(lakehouse: Lakehouse, days: DayRange = ALL_DAYS) -> None:
    """Refresh the weekly and serving tables for days that the daily job has already written."""
    write_weekly_features(lakehouse, days)
    publish_latest(lakehouse, lakehouse.player_features().attach().read(days))


def feature_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return rolling seven-day features for each player and active day."""
    return write_weekly_features(
        Lakehouse.scratch(spark, read_events(spark, data_dir))
    ).read()


_DEFAULT_LOAD_RANGES = (
    DayRange(date(2025, 3, 6), date(2025, 3, 10)),
    DayRange(date(2025, 3, 11), date(2025, 3, 14)),
    DayRange(last=date(2025, 3, 5)),
)


def feature_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    load_ranges: Sequence[DayRange] = _DEFAULT_LOAD_RANGES,
) -> DataFrame:
    """Publish each date range in ``load_ranges`` in order and return the resulting serving table."""
    features = materialise(
        player_days(read_events(spark, data_dir)).select(*SERVED_FEATURES)
    )
    lakehouse = Lakehouse.scratch(spark)
    for day_range in load_ranges:
        publish_latest(lakehouse, features.filter(day_range.holds_date("feature_date")))
    return serving_table(lakehouse).read()
