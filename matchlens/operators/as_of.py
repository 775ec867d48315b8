"""As-of join: look up the latest value for a key at each row's timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from matchlens.functions.columns import present
from matchlens.operators.ordered import OrderedGroups


def join_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Add ``value_column`` from the latest version of each row's key at or before its time, or null if none exists.

    Both inputs must have ``key`` and ``time_column``. If versions share a timestamp, the greatest value wins.
    Rows and versions are sorted into one timeline per key and the latest version is forward-filled,
    so a row never fans out to multiple versions.
    """
    valid_versions_df = versions_df.filter(present(key, time_column)).select(
        key, time_column, struct(time_column, value_column).alias("_version")
    )
    timeline_df = df.unionByName(
        valid_versions_df, allowMissingColumns=True
    ).withColumn("_is_row", isnull("_version"))
    ordered_groups, timeline_df = OrderedGroups.fit_numbered(
        timeline_df, [key], [time_column, "_is_row"]
    )
    matched_df = ordered_groups.earlier_maximum(
        timeline_df, "_in_force", "_version"
    ).filter("_is_row")
    return matched_df.select(*df.columns, f"_in_force.{value_column}")
