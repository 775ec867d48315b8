"""Clustering, outlier detection and nearest-neighbour search on each session's five median metrics."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    get,
    isnull,
    lit,
    sqrt,
    stddev_pop,
    struct,
    zeroifnull,
)

from matchlens.functions.columns import is_true, sum_of
from matchlens.learning.parameters import load_parameters, save_parameters
from matchlens.operators.neighbours import nearest_neighbours
from matchlens.plans.sessions import session_profiles
from matchlens.plans.verdicts import session_verdicts
from matchlens.schemas import METRICS, SESSION_KEYS
from matchlens.sources.dataset import read_events, read_reviews
from matchlens.sources.folders import materialise, new_scratch_path

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
OUTLIER_DISTANCE_THRESHOLD = 20.5
_EIGENVALUE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Standardisation parameters: the profile count and each metric's mean and population standard deviation."""

    sessions: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, profiles: DataFrame) -> "Scaling":
        """Compute the scaling parameters in a single pass."""
        means = array(*(zeroifnull(avg(metric)) for metric in METRICS))
        stddevs = array(*(zeroifnull(stddev_pop(metric)) for metric in METRICS))
        return cls(*profiles.agg(count("*"), means, stddevs).first())

    def point(self) -> Column:
        """Return a profile's z-scores as the ``point`` array column. Zero-variance metrics map to 0."""
        metric_stats = zip(METRICS, self.means, self.deviations, strict=True)
        return array(
            *(
                (col(name) - mean) / sd if sd else lit(0.0)
                for name, mean, sd in metric_stats
            )
        ).alias("point")


def cluster_styles(
    profiles: DataFrame,
    path: str,
    num_clusters: int = 6,
    target_cost_ratio: float = 0.35,
    max_attempts: int = 8,
) -> DataFrame:
    """Return each session's ``cluster_id`` and distance to its centroid; save scaling and centroids to ``path``.

    K-means can converge to a poor local optimum, so it is run with up to ``max_attempts`` seeds, stopping once
    the best model leaves at most ``target_cost_ratio`` of the variance unexplained.
    """
    scaling = Scaling.fit(profiles)
    points = profiles.select(*SESSION_KEYS, scaling.point()).withColumn(
        "features", array_to_vector("point")
    )
    total_variance = scaling.sessions * np.count_nonzero(scaling.deviations)
    assignments = points.withColumn("cluster_id", lit(0))
    best_cost = total_variance
    for seed in range(max_attempts):
        if best_cost <= target_cost_ratio * total_variance:
            break
        model = KMeans(
            k=num_clusters, predictionCol="cluster_id", maxIter=50, tol=0.005, seed=seed
        ).fit(points)
        if model.summary.trainingCost < best_cost:
            assignments = model.transform(points)
            best_cost = model.summary.trainingCost

    coordinates = [get("point", axis) for axis in range(len(METRICS))]
    centroids = np.zeros((num_clusters, len(coordinates)))
    for cluster_id, *mean in (
        assignments.groupBy("cluster_id").agg(*map(avg, coordinates)).collect()
    ):
        centroids[cluster_id] = mean
    save_parameters(
        points.sparkSession,
        path,
        means=scaling.means,
        deviations=scaling.deviations,
        cluster_means=centroids,
    )
    centroid = (
        get(lit(axis_means), "cluster_id") for axis_means in centroids.T.tolist()
    )
    distance = sqrt(
        sum_of(
            (value - mean) ** 2
            for value, mean in zip(coordinates, centroid, strict=True)
        )
    )
    return assignments.select(*SESSION_KEYS, "cluster_id", distance.alias("distance"))


def fit_baseline(cleared_profiles: DataFrame, path: str) -> None:
    """Compute and save the count, mean vector and sample covariance matrix of the cleared profiles."""
    means = array(*(zeroifnull(avg(metric)) for metric in METRICS))
    matrix = array(
        *(
            array(*(zeroifnull(covar_samp(*sorted([a, b]))) for b in METRICS))
            for a in METRICS
        )
    )
    session_count, mean, covariance = cleared_profiles.agg(
        count("*"), means, matrix
    ).first()
    save_parameters(
        cleared_profiles.sparkSession,
        path,
        sessions=session_count,
        mean=mean,
        covariance=covariance,
    )


def mahalanobis_squared(spark: SparkSession, path: str) -> Column:
    """Return the squared Mahalanobis distance from a saved baseline; null if the baseline is too small or singular."""
    baseline = load_parameters(spark, path)
    null_distance = lit(None).cast("double")
    stddevs = np.sqrt(np.diag(baseline["covariance"]))
    if baseline["sessions"] <= len(METRICS) or not stddevs.all():
        return null_distance
    # Check for singularity on the correlation matrix, which is independent of the metrics' units.
    eigenvalues, eigenvectors = np.linalg.eigh(
        baseline["covariance"] / np.outer(stddevs, stddevs)
    )
    if eigenvalues.min() < _EIGENVALUE_TOLERANCE:
        return null_distance
    centred = [
        col(metric) - mean
        for metric, mean in zip(METRICS, baseline["mean"].tolist(), strict=True)
    ]
    whitening = ((eigenvectors / np.sqrt(eigenvalues)).T / stddevs).tolist()
    whitened = (
        sum_of(value * weight for value, weight in zip(centred, row, strict=True))
        for row in whitening
    )
    return sum_of(component**2 for component in whitened)


def build_labelled_profiles(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Label session profiles with ``is_cheater`` (null without a verdict) and materialise them for reuse."""
    verdicts = session_verdicts(reviews).select(*SESSION_KEYS, "is_cheater")
    return materialise(session_profiles(events).join(verdicts, SESSION_KEYS, "left"))


def flag_outlier_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Fit and save a baseline on the cleared sessions from ``build_labelled_profiles``, then score every session."""
    is_cleared = is_true(~col("is_cheater"))
    fit_baseline(profiles.filter(is_cleared), path)
    distance = mahalanobis_squared(profiles.sparkSession, path)
    scored = profiles.select(
        *SESSION_KEYS,
        is_cleared.alias("in_baseline"),
        distance.alias("distance_squared"),
    )
    return scored.withColumn(
        "is_outlier", col("distance_squared") > OUTLIER_DISTANCE_THRESHOLD
    )


def find_lookalikes(profiles: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find the nearest unlabelled neighbours of each cheating session from ``build_labelled_profiles``."""
    point_columns = [struct(*SESSION_KEYS).alias("id"), Scaling.fit(profiles).point()]
    cheaters = profiles.filter("is_cheater").select(*point_columns)
    unlabelled = profiles.filter(isnull("is_cheater")).select(*point_columns)
    return nearest_neighbours(cheaters, unlabelled, num_neighbours).select(
        "id.*",
        col("place").alias("neighbour_rank"),
        *(col(f"neighbour.{name}").alias(f"neighbour_{name}") for name in SESSION_KEYS),
        "distance",
    )


def play_style_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster sessions into six play styles, without labels, to reveal groups with non-human behaviour."""
    profiles = materialise(session_profiles(read_events(spark, data_dir)))
    return cluster_styles(
        profiles, model_path or new_scratch_path(spark, "play-styles")
    )


def multivariate_outliers(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Flag sessions whose metrics are jointly unlikely given the mean and covariance of cleared sessions."""
    profiles = build_labelled_profiles(
        read_events(spark, data_dir), read_reviews(spark, data_dir)
    )
    return flag_outlier_profiles(
        profiles, model_path or new_scratch_path(spark, "clean-baseline")
    )


def cheater_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar unlabelled sessions for each confirmed cheating session."""
    return find_lookalikes(
        build_labelled_profiles(
            read_events(spark, data_dir), read_reviews(spark, data_dir)
        )
    )
