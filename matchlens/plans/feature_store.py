"""Model features: point-in-time lookups, rolling weekly aggregates and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from matchlens.functions.columns import (
    alias_columns,
    present,
    record,
    stack_columns,
    explode_structs,
)
from matchlens.functions.readings import partial_mean_aggs
from matchlens.functions.risk import RISK_METRICS, risk_score
from matchlens.functions.times import arrived_same_day, utc_day
from matchlens.operators.joins import look_up
from matchlens.plans.features import count_anomalies, with_feature_date, player_days
from matchlens.plans.verdicts import session_verdicts
from matchlens.schemas import (
    PLAYER_DAY_KEYS,
    PLAYER_FEATURES_SCHEMA,
    SESSION_KEYS,
    subset_schema,
)
from matchlens.sources.dataset import read_events, read_input, read_reviews

_DAYS_PER_WEEK = 7
_LOOKUP_COLUMNS = (
    "feature_date",
    "total_events",
    "total_anomalies",
    "kd_ratio",
    "avg_accuracy",
    "risk_score",
)
_WEEKLY_DISTINCT_COLUMNS = {"total_sessions": "session_id", "total_matches": "match_id"}
WEEKLY_FEATURES_SCHEMA = {
    **subset_schema(PLAYER_FEATURES_SCHEMA, *PLAYER_DAY_KEYS),
    "active_days": "int",
    **dict.fromkeys(
        (*_WEEKLY_DISTINCT_COLUMNS, "total_events", "total_anomalies"), "bigint"
    ),
    **subset_schema(
        PLAYER_FEATURES_SCHEMA,
        *(f"avg_{metric}" for metric in RISK_METRICS),
        "risk_score",
    ),
}

# Histogram bin widths for drift monitoring. The range of bins is unbounded.
_BIN_WIDTHS = {
    "avg_accuracy": 0.05,
    "avg_reaction_time_ms": 25,
    "avg_movement_speed": 1,
    "avg_headshot_ratio": 0.05,
    "total_anomalies": 1,
}


def features_as_of(
    requests: DataFrame,
    events: DataFrame,
    time_col: str,
    max_age_days: int = _DAYS_PER_WEEK,
) -> DataFrame:
    """Join each request to its player's last complete day of features before ``time_col``, up to ``max_age_days`` old.

    To prevent data leakage, a day's features use only the events received before that day ended.
    Each player-day is exploded to the request dates it is valid for, which makes this an equi-join.
    """
    next_active_date = lead("feature_date").over(
        Window.partitionBy("player_id").orderBy("feature_date")
    )
    feature_lookup = (
        player_days(events.filter(present("player_id") & arrived_same_day()))
        .withColumn(
            "lifetime",
            least(datediff(next_active_date, "feature_date"), lit(max_age_days)),
        )
        .withColumn("age", explode(sequence(lit(1), "lifetime")))
        .select(
            "player_id",
            date_add("feature_date", "age").alias("request_date"),
            *_LOOKUP_COLUMNS,
        )
    )
    dated_requests = requests.withColumn("request_date", utc_day(time_col))
    return look_up(
        dated_requests, feature_lookup, ["player_id", "request_date"], "left"
    ).drop("request_date")


def build_training_set(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each labelled session's verdict to its player's features as of the session start."""
    session_starts = events.groupBy(*SESSION_KEYS).agg(
        F.min("event_received").alias("first_received")
    )
    labelled_sessions = session_starts.join(
        session_verdicts(reviews).drop("reviewed_at"), SESSION_KEYS
    )
    return features_as_of(labelled_sessions, events, "first_received")


def weekly_features(events: DataFrame) -> DataFrame:
    """Compute rolling features for each active player-day, covering that day and the previous six.

    All windows run over one row per day, so partition size is bounded by the number of days.
    """
    dated_events = with_feature_date(events).filter(present("player_id"))
    additive_aggs = {
        "total_events": count("event_id"),
        "total_anomalies": count_anomalies(),
        **partial_mean_aggs(RISK_METRICS),
    }
    week_window = (
        Window.partitionBy("player_id")
        .orderBy(unix_date("feature_date"))
        .rangeBetween(1 - _DAYS_PER_WEEK, 0)
    )
    weekly_totals = (
        dated_events.groupBy(*PLAYER_DAY_KEYS)
        .agg(*alias_columns(additive_aggs))
        .select(
            *PLAYER_DAY_KEYS,
            count("*").over(week_window).cast("int").alias("active_days"),
            *(F.sum(name).over(week_window).alias(name) for name in additive_aggs),
        )
    )
    means = {
        f"avg_{metric}": try_divide(f"sum_{metric}", f"count_{metric}")
        for metric in RISK_METRICS
    }
    return (
        weekly_totals.join(
            _weekly_distinct_counts(dated_events), PLAYER_DAY_KEYS, "left"
        )
        .fillna(0, list(_WEEKLY_DISTINCT_COLUMNS))
        .select(
            *PLAYER_DAY_KEYS,
            "active_days",
            *_WEEKLY_DISTINCT_COLUMNS,
            "total_events",
            "total_anomalies",
            *alias_columns(means),
        )
        .withColumn("risk_score", risk_score())
    )


def _weekly_distinct_counts(dated_events: DataFrame) -> DataFrame:
    """Count distinct sessions and matches over a rolling week, without replicating every id seven times.

    The count is a running sum of deltas: +1 on a day an id appears, and -1 a week later or on its
    next appearance, whichever comes first.
    """
    occurrences = (
        dated_events.select(*PLAYER_DAY_KEYS, *_WEEKLY_DISTINCT_COLUMNS.values())
        .distinct()
        .unpivot(PLAYER_DAY_KEYS, list(_WEEKLY_DISTINCT_COLUMNS.values()), "kind", "id")
        .groupBy("player_id", "kind", "id")
        .agg(sort_array(collect_set("feature_date")).alias("days"))
        .select("*", posexplode("days").alias("index", "entered"))
    )
    expiry_date = least(
        get("days", col("index") + 1), date_add("entered", _DAYS_PER_WEEK)
    )
    deltas = explode_structs(
        [
            record(feature_date=col("entered"), step=1),
            record(feature_date=expiry_date, step=-1),
        ]
    )
    delta_aggs = {
        name: F.sum(when(present("id") & (col("kind") == source_col), col("step")))
        for name, source_col in _WEEKLY_DISTINCT_COLUMNS.items()
    }
    cumulative_window = Window.partitionBy("player_id").orderBy("feature_date")
    daily = (
        occurrences.select("player_id", "kind", "id", deltas)
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(*alias_columns(delta_aggs))
    )
    return daily.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in delta_aggs}
    )


def measure_feature_drift(features: DataFrame) -> DataFrame:
    """Compare each monitored feature's daily histogram with a baseline of the previous seven days.

    ``shifted_share`` is the total variation distance: the share of the day's players who would have to
    change bins for the distributions to match. It is null when the baseline is empty.
    """
    bins = {
        name: floor(F.round(col(name) / width, 9))
        for name, width in _BIN_WIDTHS.items()
    }
    current = col("own")
    baseline = col("earlier")
    is_current_day = col("age") == 0
    # Window partitions hold one row per non-empty bin, not per player.
    window = Window.partitionBy("feature_date", "feature")
    share_diff = current / col("player_days") - try_divide(
        baseline, "baseline_player_days"
    )
    return (
        features.filter(present("player_id"))
        .select("feature_date", stack_columns(bins, "feature", "bin"))
        .filter(present("bin"))
        .groupBy("feature_date", "feature", "bin")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(_DAYS_PER_WEEK))))
        .groupBy(
            date_add("feature_date", "age").alias("feature_date"), "feature", "bin"
        )
        .agg(
            F.sum(when(is_current_day, col("count")).otherwise(0)).alias("own"),
            F.sum(when(~is_current_day, col("count")).otherwise(0)).alias("earlier"),
        )
        .withColumns(
            {
                "player_days": F.sum(current).over(window),
                "baseline_player_days": F.sum(baseline).over(window),
            }
        )
        .filter("player_days > 0")
        .groupBy("feature_date", "feature", "player_days", "baseline_player_days")
        .agg((F.sum(F.abs(share_diff)) / 2).alias("shifted_share"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feature drift against the previous week, to show when models may need retraining."""
    return measure_feature_drift(player_days(read_events(spark, data_dir)))


def feature_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily features available at the time of each feature store request."""
    requests = read_input(spark, data_dir, "feature_requests").distinct()
    return features_as_of(requests, read_events(spark, data_dir), "requested_at")


def feature_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled sessions with point-in-time features, for training models that score a player before a match."""
    return build_training_set(
        read_events(spark, data_dir), read_reviews(spark, data_dir)
    )
