"""Player profile history, derived from the profile change feed.

Changes are applied in order of ``changed_at``, then ``change_id``. Arrival order and duplicate
deliveries do not affect the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, lag, lead, lit, struct, when

from matchlens.functions.columns import present
from matchlens.operators.as_of import join_as_of
from matchlens.operators.joins import look_up
from matchlens.operators.ordered import OrderedGroups
from matchlens.operators.ranking import latest
from matchlens.plans.anomalies import detect_anomalies
from matchlens.schemas import PROFILE_ATTRIBUTES
from matchlens.sources.dataset import read_events, read_profile_changes


def _profile_after_change() -> Column:
    """Return the profile struct after a change. It is null after a deletion, as it is before a player's first change."""
    return when(~col("is_deleted"), struct(*PROFILE_ATTRIBUTES)).alias("profile")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each player, which may be a deletion."""
    return latest(changes, ["player_id"], ["changed_at", "change_id"])


def build_scd2_history(changes: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Build the SCD Type 2 history: one row per profile version, valid until the next change that modifies it.

    ``only`` is an optional DataFrame of distinct player ids to restrict the history to.
    """
    player_groups = OrderedGroups.fit(changes, ["player_id"], ["changed_at"])
    if only is not None:
        changes = look_up(changes, only, ["player_id"], "semi")
    deduplicated = latest(changes, ["player_id", "changed_at"], ["change_id"])
    transitions = player_groups.neighbours(
        deduplicated.select(
            "player_id", "changed_at", "change_id", _profile_after_change()
        ),
        lambda window: {"earlier": lag("profile").over(window)},
        keep=~equal_null("profile", "earlier"),
        before=1,
    )
    versions = player_groups.neighbours(
        transitions,
        lambda window: {"valid_to": lead("changed_at").over(window)},
        keep=present("profile"),
        after=1,
    )
    return player_groups.running_sums(versions, {"place": lit(1)}).select(
        "player_id",
        col("place").cast("int").alias("version_no"),
        "change_id",
        "profile.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def join_profiles_as_of(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each row to the profile for its ``player_id`` as of its ``event_time``."""
    versions = changes.select(
        "player_id",
        col("changed_at").alias("event_time"),
        struct("change_id", _profile_after_change()).alias("change"),
    )
    state = (
        when(isnull("change"), "unknown")
        .when(isnull("change.profile"), "deleted")
        .otherwise("active")
    )
    joined = join_as_of(df, versions, "player_id", "event_time", "change")
    return joined.select(
        *df.columns,
        state.alias("profile_state"),
        "change.change_id",
        "change.profile.*"
    )


def anomalies_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each anomaly with the player's profile as of the event time."""
    anomalies = detect_anomalies(read_events(spark, data_dir))
    projected = anomalies.select("event_id", "event_time", "player_id", "anomaly_type")
    return join_profiles_as_of(projected, read_profile_changes(spark, data_dir))
