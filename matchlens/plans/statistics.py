"""Statistical anomaly detection against per-player and population baselines."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    row_number,
    stddev_samp,
    try_divide,
)

from matchlens.functions.columns import first_match, present
from matchlens.functions.readings import readings
from matchlens.functions.rules import DEFAULT_RULES, Rule, RuleBook
from matchlens.operators.clipping import sigma_clip
from matchlens.operators.joins import look_up
from matchlens.operators.ordered import OrderedGroups
from matchlens.operators.quantiles import histogram, medians, with_cumulative_counts
from matchlens.operators.smoothing import with_ewma
from matchlens.schemas import METRICS
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import materialise

# Scales the median absolute deviation (MAD) to estimate the standard deviation of normally distributed data.
_MAD_SCALE = 0.6745
# Floating-point error can push the average of readings that equal a threshold just past it.
_ROUNDING_TOLERANCE = 1e-10


def _player_readings(events: DataFrame) -> tuple[OrderedGroups, DataFrame]:
    """Return the time ordering and the deduplicated readings for each player and metric.

    Events are shuffled once, before unpivoting expands them into five times as many rows.
    """
    sort_keys = ["event_time", "event_id"]
    player_events = events.filter(present("player_id", *sort_keys)).select(
        "player_id", *sort_keys, *METRICS
    )
    players = OrderedGroups.fit(
        player_events, ["player_id"], sort_keys, fan_out=len(METRICS)
    )
    series = players.refine(["metric"], ["metric_value"])
    return series, series.without_ties(
        readings(players.gather(player_events), [*players.task_keys, *sort_keys])
    )


def flag_rolling_zscores(
    events: DataFrame,
    window_size: int = 20,
    min_periods: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag readings over ``threshold`` standard deviations from the player's previous ``window_size`` readings."""

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-window_size, -1)
        return {
            "has_baseline": row_number().over(window) > min_periods,
            "baseline_mean": avg("metric_value").over(trailing_window),
            "baseline_sd": stddev_samp("metric_value").over(trailing_window),
        }

    series, player_readings = _player_readings(events)
    z_score = try_divide(col("metric_value") - col("baseline_mean"), "baseline_sd")
    is_outlier = col("has_baseline") & (F.abs(z_score) > threshold)
    flagged = series.neighbours(
        player_readings, build_baseline_columns, keep=is_outlier, before=window_size
    )
    return flagged.select(
        *series.keys,
        *series.order,
        "baseline_mean",
        "baseline_sd",
        z_score.alias("z_score")
    )


def flag_ewma_breaches(
    events: DataFrame, alpha: float = 0.2, rules: RuleBook = DEFAULT_RULES
) -> DataFrame:
    """Flag readings where the metric's EWMA over the player's full history breaches the rule's threshold."""

    def breaches_with_tolerance(rule: Rule) -> Column:
        return rule.broken_by(col("ewma") - _ROUNDING_TOLERANCE) & rule.broken_by(
            col("ewma") + _ROUNDING_TOLERANCE
        )

    series, player_readings = _player_readings(events)
    is_breach = first_match(
        (col("metric") == rule.metric, breaches_with_tolerance(rule))
        for rule in rules.rules
    )
    smoothed = with_ewma(series, player_readings, "metric_value", alpha)
    return smoothed.filter(is_breach).select(
        *series.keys, "reading_no", *series.order, "ewma"
    )


def flag_weapon_outliers(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Flag events whose accuracy has a robust z-score above ``threshold``, based on the weapon's median and MAD."""
    weapon_keys = ["weapon_id"]
    columns = ("event_id", "event_time", "player_id", *weapon_keys, "accuracy")
    weapon_events = events.filter(present(*weapon_keys, "accuracy")).select(*columns)
    counts = histogram(weapon_events, weapon_keys, "accuracy")
    counts_with_median = look_up(
        counts, medians(counts, weapon_keys, "weapon_median"), weapon_keys
    )
    deviations = materialise(
        counts_with_median.withColumn(
            "value", F.abs(col("value") - col("weapon_median"))
        )
    )
    baselines = materialise(
        medians(deviations, [*weapon_keys, "weapon_median"], "weapon_mad")
    )
    robust_z = try_divide(
        _MAD_SCALE * (col("accuracy") - col("weapon_median")), "weapon_mad"
    )
    return (
        look_up(weapon_events, baselines, weapon_keys)
        .withColumn("robust_z", robust_z)
        .filter(col("robust_z") > threshold)
    )


def measure_version_drift(events: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each client version and all others, per metric.

    Between a version's observed values its empirical CDF is flat and the others' can only increase, so the
    maximum difference occurs at or just below one of those values. Only those points are evaluated.
    """
    version_keys = ["metric", "client_version"]
    counts = histogram(
        readings(events.filter(present("client_version")), ["client_version"]),
        version_keys,
        "metric_value",
    )
    value = col("value")
    frequency = col("copies")
    overall_frequency = col("all_copies")
    overall = materialise(
        counts.groupBy("metric", "value").agg(F.sum(frequency).alias("all_copies"))
    )
    overall = OrderedGroups.fit(overall, ["metric"], ["value"]).running_sums(
        overall,
        sums={"all_last_place": overall_frequency},
        totals={"all_size": overall_frequency, "all_sum": value * overall_frequency},
    )

    def compute_cdf_distance(version_rank: Column, overall_rank: Column) -> Column:
        other_cdf = try_divide(
            overall_rank - version_rank, col("all_size") - col("group_size")
        )
        return F.abs(version_rank / col("group_size") - other_cdf)

    distance_at_value = compute_cdf_distance(col("last_place"), col("all_last_place"))
    distance_below_value = compute_cdf_distance(
        col("last_place") - frequency, col("all_last_place") - overall_frequency
    )
    version_count = F.sum(frequency)
    version_sum = F.sum(value * frequency)
    other_count = F.max("all_size") - version_count
    return (
        look_up(
            with_cumulative_counts(counts, version_keys), overall, ["metric", "value"]
        )
        .groupBy(*version_keys)
        .agg(
            version_count.alias("version_count"),
            other_count.alias("other_count"),
            (version_sum / version_count).alias("version_mean"),
            try_divide(F.max("all_sum") - version_sum, other_count).alias("other_mean"),
            F.max(greatest(distance_at_value, distance_below_value)).alias(
                "ks_distance"
            ),
        )
    )


def clip_baselines(
    events: DataFrame, num_sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation per metric and weapon after iterative sigma clipping."""
    baseline_keys = ["metric", "weapon_id"]
    counts = histogram(readings(events, ["weapon_id"]), baseline_keys, "metric_value")
    return sigma_clip(counts, baseline_keys, num_sigmas, max_iterations)


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to the same player's previous twenty readings."""
    return flag_rolling_zscores(read_events(spark, data_dir))


def ewma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained cheating, where a player's smoothed metric breaches the rule's threshold."""
    return flag_ewma_breaches(read_events(spark, data_dir))


def weapon_robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accuracy outliers per weapon, using a baseline that is robust to cheaters."""
    return flag_weapon_outliers(read_events(spark, data_dir))


def version_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each metric's distribution drift by client version, which can make fixed thresholds unreliable."""
    return measure_version_drift(read_events(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate legitimate players' mean and standard deviation per weapon and metric, as z-score baselines."""
    return clip_baselines(read_events(spark, data_dir))
