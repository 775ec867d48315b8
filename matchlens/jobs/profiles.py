"""Full and incremental loads of the SCD type 2 player profile history."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlens.functions.times import midnight
from matchlens.operators.joins import look_up
from matchlens.plans.profiles import build_scd2_history
from matchlens.schemas import PROFILE_ATTRIBUTES, PROFILE_CHANGES_SCHEMA
from matchlens.sources.dataset import read_profile_changes
from matchlens.sources.folders import materialise
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import Table

PROFILE_HISTORY = {
    "player_id": "string",
    "version_no": "int",
    "change_id": "bigint",
    **dict.fromkeys(PROFILE_ATTRIBUTES, "string"),
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}


def history_table(lakehouse: Lakehouse) -> Table:
    """Return the history table, which has one row per player and profile version."""
    return lakehouse.table(
        "silver", "profile_history", PROFILE_HISTORY, lakehouse.by_player()
    )


def merge_profile_changes(lakehouse: Lakehouse, changes: DataFrame) -> None:
    """Merge a batch of changes into the history, leaving players outside the batch unchanged.

    A late-arriving change can turn an earlier no-op into a real change, and the history does not record no-ops.
    All changes are therefore kept in a change log, from which the affected players' history is rebuilt.
    Duplicate changes are ignored, so merging the same batch again leaves the history unchanged.
    """
    change_log = lakehouse.table(
        "bronze", "profile_changes", PROFILE_CHANGES_SCHEMA, lakehouse.by_player()
    ).create()
    history = history_table(lakehouse).create()
    buckets = change_log.append(changes).partitions
    players = changes.select("player_id").distinct()
    versions = build_scd2_history(change_log.read_partitions(buckets), only=players)
    unchanged = look_up(
        history.read_partitions(buckets), players, ["player_id"], "anti"
    )
    history.rewrite(unchanged.unionByName(versions), buckets)


def profile_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full profile history, with one row per version and its validity interval."""
    table = history_table(Lakehouse.scratch(spark)).create()
    table.replace(build_scd2_history(read_profile_changes(spark, data_dir)))
    return table.read()


def profile_history_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2025, 3, 8), date(2025, 3, 13)),
) -> DataFrame:
    """Merge the change feed in batches split at ``cutoffs`` and return a snapshot of the history after each."""
    changes = read_profile_changes(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    cutoff_filters = [
        lit(False),
        *(col("received_at") < midnight(cutoff) for cutoff in cutoffs),
        lit(True),
    ]
    output_columns = (
        "player_id",
        "valid_from",
        "valid_to",
        "is_current",
        "change_id",
        *PROFILE_ATTRIBUTES,
    )
    snapshots = []
    for load_no, (before_start, before_end) in enumerate(
        pairwise(cutoff_filters), start=1
    ):
        merge_profile_changes(lakehouse, changes.filter(before_end & ~before_start))
        snapshots.append(
            materialise(
                history_table(lakehouse)
                .read()
                .select(lit(load_no).alias("load_no"), *output_columns)
            )
        )
    return reduce(DataFrame.union, snapshots)
