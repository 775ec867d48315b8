"""Random forest classifiers trained on reviewed sessions to predict cheating and cheat type."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    lit,
    map_from_arrays,
    stddev_pop,
    try_element_at,
    when,
    zeroifnull,
)

from matchlens.functions.columns import first_match, present
from matchlens.functions.readings import plausible
from matchlens.functions.rules import DEFAULT_RULES, is_anomaly
from matchlens.functions.times import midnight
from matchlens.plans.evaluation import area_under_roc
from matchlens.plans.sessions import filter_session_events
from matchlens.plans.verdicts import session_verdicts
from matchlens.schemas import METRICS, SESSION_KEYS
from matchlens.sources.dataset import read_events, read_reviews
from matchlens.sources.folders import materialise, new_scratch_path

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2025, 3, 11)

_MISSING_FILL_VALUE = -1.0
# Maximum number of classes supported by Spark's tree classifiers.
_MAX_LABELS = 100
_ROWS_PER_TASK = 10_000


def verdict_label() -> Column:
    """Map a verdict to the binary label 'cheater' or 'clean'."""
    return when(col("is_cheater"), "cheater").otherwise("clean")


def cheat_type_label() -> Column:
    """Map a verdict to its cheat type or 'clean'; null if the cheat type was not recorded."""
    return when(col("is_cheater"), col("cheat_type")).otherwise("clean")


def build_session_features(events: DataFrame) -> DataFrame:
    """Build each session's ``inputs`` feature array from metric statistics, rule hit rates and combat statistics.

    Min, max and standard deviation matter because many cheats are enabled for only part of a session.
    """
    agg_funcs = (avg, stddev_pop, F.min, F.max)
    conditions = (
        *(rule.holds() for rule in DEFAULT_RULES.rules),
        is_anomaly(),
        col("is_alive"),
    )
    features = [
        *(
            agg_func(value)
            for value in map(plausible, METRICS)
            for agg_func in agg_funcs
        ),
        *(avg(condition.cast("int")) for condition in conditions),
        avg("damage_dealt"),
        avg("damage_taken"),
        F.max("kills") / F.count("*"),
        F.count("*"),
    ]
    imputed = array(
        *(
            coalesce(value.cast("double"), lit(_MISSING_FILL_VALUE))
            for value in features
        )
    )
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEYS)
        .agg(imputed.alias("inputs"))
    )


def label_sessions(
    events: DataFrame, reviews: DataFrame, label: Column, training_cutoff: date
) -> DataFrame:
    """Return sessions with ``inputs``, ``label`` and a time-based ``split``.

    'train' uses point-in-time labels from before ``training_cutoff``, even if they were overturned later.
    'test' contains the sessions labelled only on or after the cutoff.
    """
    verdicts_at_cutoff = session_verdicts(
        reviews.filter(col("reviewed_at") < midnight(training_cutoff))
    )
    split = (
        when(present("early"), "train")
        .when(present("final"), "test")
        .otherwise("unlabelled")
    )
    return materialise(
        build_session_features(events)
        .join(
            verdicts_at_cutoff.select(*SESSION_KEYS, label.alias("early")),
            SESSION_KEYS,
            "left",
        )
        .join(
            session_verdicts(reviews).select(*SESSION_KEYS, label.alias("final")),
            SESSION_KEYS,
            "left",
        )
        .select(
            *SESSION_KEYS,
            "inputs",
            coalesce("early", "final").alias("label"),
            split.alias("split"),
        )
    )


@dataclass(frozen=True)
class SessionClassifier:
    """A random forest model and its class labels. ``forest`` is None if there are fewer than two labels."""

    labels: list[str]
    forest: RandomForestClassificationModel | None

    @staticmethod
    def train(sessions: DataFrame, path: str) -> None:
        """Fit on the 'train' split with balanced class weights and save the model to a new directory.

        Raises ValueError for more than 100 distinct labels, the class limit of Spark's random forests.
        """
        training = sessions.filter("split = 'train'")
        training.groupBy("label").count().write.parquet(f"{path}/labels")
        counts = _read_label_counts(sessions.sparkSession, path)
        if len(counts) < 2:
            return
        total = sum(counts.values())
        label_index = first_match(
            (col("label") == label, float(index)) for index, label in enumerate(counts)
        )
        weight = first_match(
            (col("label") == label, total / count) for label, count in counts.items()
        )
        num_partitions = min(
            math.ceil(total / _ROWS_PER_TASK),
            4 * sessions.sparkSession.sparkContext.defaultParallelism,
        )
        examples = (
            # Bootstrap sampling depends on row position, so fix the partitioning and order for reproducibility.
            training.repartition(num_partitions, *SESSION_KEYS)
            .sortWithinPartitions(*SESSION_KEYS)
            .select(
                array_to_vector("inputs").alias("features"),
                label_index.alias("label"),
                weight.alias("weight"),
            )
        )
        forest = RandomForestClassifier(
            weightCol="weight", numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=1
        )
        forest.fit(examples).save(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SessionClassifier":
        """Load a classifier saved by ``train``."""
        labels = list(_read_label_counts(spark, path))
        return cls(
            labels,
            (
                RandomForestClassificationModel.load(f"{path}/forest")
                if len(labels) > 1
                else None
            ),
        )

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add ``chances``, a map from each label to its probability, and the ``predicted`` label."""
        if self.forest:
            scored = self.forest.transform(
                sessions.withColumn("features", array_to_vector("inputs"))
            )
            scored = scored.withColumn("chances", vector_to_array("probability"))
        else:
            scored = sessions.withColumn(
                "chances", array_repeat(lit(1.0), len(self.labels))
            )
        labels = lit(self.labels).cast("array<string>")
        prediction = try_element_at(
            labels, array_position("chances", array_max("chances")).cast("int")
        )
        probabilities = map_from_arrays(labels, "chances")
        return scored.select(
            *sessions.columns,
            prediction.alias("predicted"),
            probabilities.alias("chances"),
        )


def _read_label_counts(spark: SparkSession, path: str) -> dict[str, int]:
    counts = (
        spark.read.schema("label string, count bigint")
        .parquet(f"{path}/labels")
        .take(_MAX_LABELS + 1)
    )
    if len(counts) > _MAX_LABELS:
        raise ValueError(
            f"the verdicts use more than {_MAX_LABELS} labels; merge the rare ones before training"
        )
    return dict(sorted(counts))


def classify_sessions(
    events: DataFrame,
    reviews: DataFrame,
    label: Column,
    training_cutoff: date,
    path: str,
) -> DataFrame:
    """Train and save a classifier, then reload it and score every session."""
    sessions = label_sessions(events, reviews, label, training_cutoff)
    SessionClassifier.train(sessions, path)
    return SessionClassifier.load(events.sparkSession, path).score(sessions)


def apply_classifier(events: DataFrame, path: str) -> DataFrame:
    """Return each session's ``predicted`` label and ``chances`` using a previously saved classifier."""
    return (
        SessionClassifier.load(events.sparkSession, path)
        .score(build_session_features(events))
        .drop("inputs")
    )


def _cheat_probability() -> Column:
    return zeroifnull(try_element_at("chances", lit("cheater")))


def evaluate_test_auc(scored: DataFrame) -> Row | None:
    """Return the class counts and ROC AUC for the 'test' split, or None if the split is empty."""
    test_scores = scored.filter("split = 'test'").select(
        lit("cheat_probability").alias("metric"),
        _cheat_probability().alias("metric_value"),
        (col("label") == "cheater").alias("is_cheater"),
    )
    return area_under_roc(test_scores).first()


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the 'test' sessions by true and predicted label."""
    return (
        scored.filter("split = 'test'")
        .groupBy("label", "predicted")
        .agg(F.count("*").alias("sessions"))
    )


def cheat_classifier(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each session's probability of cheating, including cheats that no rule detects."""
    path = model_path or new_scratch_path(spark, "cheat-classifier")
    events = read_events(spark, data_dir)
    reviews = read_reviews(spark, data_dir)
    scored = classify_sessions(events, reviews, verdict_label(), training_cutoff, path)
    log.info(
        "saved the model to %s; on sessions judged later: %s",
        path,
        evaluate_test_auc(scored),
    )
    return scored.select(
        *SESSION_KEYS, "split", _cheat_probability().alias("cheat_probability")
    )


def cheat_type_classifier(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Classify each session as 'clean' or as one of the cheat types labelled by moderators."""
    path = model_path or new_scratch_path(spark, "cheat-type-classifier")
    events = read_events(spark, data_dir)
    reviews = read_reviews(spark, data_dir)
    scored = classify_sessions(
        events, reviews, cheat_type_label(), training_cutoff, path
    )
    log.info("saved the model to %s", path)
    for cell in compute_confusion_matrix(scored).toLocalIterator():
        log.info("judged later as %s and predicted as %s: %d sessions", *cell)
    return scored.select(
        *SESSION_KEYS, "split", col("predicted").alias("predicted_type")
    )
