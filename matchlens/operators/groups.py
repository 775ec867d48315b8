"""Skew detection: find groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlens.sources.folders import materialise

MAX_GROUP_ROWS_SETTING = "spark.matchlens.maxGroupRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "200000"))


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Return the keys of groups larger than ``max_rows`` (default ``max_group_rows``), or None if there are none."""
    max_rows = max_group_rows(df.sparkSession) if max_rows is None else max_rows
    oversized = materialise(
        df.groupBy(*keys).count().filter(col("count") > max_rows).drop("count")
    )
    return None if oversized.isEmpty() else oversized
