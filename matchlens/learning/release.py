"""Retrain the event scoring model and deploy it only if it outperforms the live model."""

import logging
from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from matchlens.functions.columns import present, record, stack_columns
from matchlens.functions.times import midnight, utc_now
from matchlens.learning.classifiers import TRAINING_CUTOFF
from matchlens.learning.scoring import Model, load_models
from matchlens.plans.evaluation import area_under_roc
from matchlens.plans.verdicts import session_verdicts
from matchlens.schemas import METRICS, SCORING_MODELS_SCHEMA, SESSION_KEYS, Columns
from matchlens.sources.dataset import read_events, read_input, read_reviews
from matchlens.sources.folders import materialise, new_scratch_path

log = logging.getLogger(__name__)

_REPORT_SCHEMA = {
    "train_rows": "bigint",
    "test_rows": "bigint",
    "intercept": "double",
    "centers": "array<double>",
    "weights": "array<double>",
    "live_model_id": "bigint",
    "new_auc": "double",
    "live_auc": "double",
    "deployed": "boolean",
}
_CUTOFF = 0.5
# A constant metric can take any weight, but it must be non-zero for its center to encode the missing-value effect.
_MIN_WEIGHT = 1e-6


def label_events(events: DataFrame, reviews: DataFrame, split_date: date) -> DataFrame:
    """Return the event metrics of reviewed sessions with ``is_cheater`` and ``is_training`` columns.

    Training rows use the verdict known before ``split_date``. Test rows come from sessions first labelled later.
    """
    training_verdicts = session_verdicts(
        reviews.filter(col("reviewed_at") < midnight(split_date))
    )
    verdicts = (
        session_verdicts(reviews)
        .join(
            training_verdicts.select(*SESSION_KEYS, col("is_cheater").alias("early")),
            SESSION_KEYS,
            "left",
        )
        .select(
            *SESSION_KEYS,
            coalesce("early", "is_cheater").alias("is_cheater"),
            present("early").alias("is_training")
        )
    )
    return events.join(verdicts, SESSION_KEYS).select(
        *METRICS, "is_cheater", "is_training"
    )


def fit_event_model(training_df: DataFrame, model_id: int) -> Model | None:
    """Fit an undeployed logistic regression model. Return None unless both classes are present.

    Scoring imputes a missing value with the metric's center. The fit therefore includes a missing-value indicator
    for each metric, then shifts the center to the value that has the same effect as that indicator.
    """
    n_rows, n_cheaters, *means = training_df.agg(
        count("*"), count_if("is_cheater"), *map(avg, METRICS)
    ).first()
    if not 0 < n_cheaters < n_rows:
        return None
    metric_means = {
        metric: mean or 0.0 for metric, mean in zip(METRICS, means, strict=True)
    }
    inputs = (
        (zeroifnull(col(metric) - mean), isnull(metric).cast("double"))
        for metric, mean in metric_means.items()
    )
    features = array_to_vector(array(*(column for pair in inputs for column in pair)))
    examples = training_df.select(
        features.alias("features"), col("is_cheater").cast("double").alias("label")
    )
    fitted = LogisticRegression(maxIter=200, tol=1e-8).fit(examples)

    coefficients = fitted.coefficients.toArray().tolist()
    weights = [weight or _MIN_WEIGHT for weight in coefficients[::2]]
    missing_effects = coefficients[1::2]
    terms = [
        (metric, metric_means[metric] + effect / weight, weight)
        for metric, weight, effect in zip(
            METRICS, weights, missing_effects, strict=True
        )
    ]
    return Model(
        model_id, None, fitted.intercept + sum(missing_effects), _CUTOFF, terms
    )


def release_model(
    events: DataFrame,
    reviews: DataFrame,
    saved: DataFrame,
    split_date: date,
    path: str,
    now: datetime | None = None,
) -> DataFrame:
    """Train a model, write it with the ``saved`` models to a new folder, and return a one-row comparison report.

    The new model is deployed as of ``now`` if its AUC on the test set is higher than the live model's.
    """
    spark = events.sparkSession
    existing_models = load_models(saved)
    labelled = materialise(label_events(events, reviews, split_date))
    used_ids = {model.model_id for model in existing_models}
    new_model = fit_event_model(
        labelled.filter("is_training"), min(set(range(1, len(used_ids) + 2)) - used_ids)
    )
    latest_deployment = max(
        (
            (m.deployed_micros, m.model_id)
            for m in existing_models
            if m.deployed_micros is not None
        ),
        default=None,
    )
    new_id = new_model and new_model.model_id
    live_id = latest_deployment and latest_deployment[1]

    candidates = materialise(
        saved.unionByName(_model_to_df(spark, new_model)) if new_model else saved
    )
    models_to_compare = [
        model
        for model in load_models(candidates)
        if model.model_id in (new_id, live_id)
    ]
    auc = _evaluate_auc(labelled.filter("NOT is_training"), models_to_compare)
    new_auc = auc.get(new_id)
    live_auc = auc.get(live_id)
    deployed = new_auc is not None and (live_auc is None or new_auc > live_auc)
    if deployed:
        deployed_at = when(col("model_id") == new_id, now or utc_now()).otherwise(
            col("deployed_at")
        )
        candidates = candidates.withColumn("deployed_at", deployed_at)
    candidates.write.parquet(path)
    log.info(
        "saved the models to %s; model %s was %sdeployed",
        path,
        new_id,
        "" if deployed else "not ",
    )

    split_sizes = labelled.agg(
        count_if("is_training"), count_if(~col("is_training"))
    ).first()
    centers, weights = (
        [term[index] for term in new_model.terms] if new_model else None
        for index in (1, 2)
    )
    comparison = (live_id, new_auc, live_auc, deployed)
    return _create_single_row_df(
        spark,
        _REPORT_SCHEMA,
        *split_sizes,
        new_model and new_model.intercept,
        centers,
        weights,
        *comparison
    )


def _evaluate_auc(events: DataFrame, models: list[Model]) -> dict[int, float | None]:
    """Return each model's ROC AUC. Logits preserve the score ranking and avoid ties from rounding to 0 or 1."""
    if not models:
        return {}
    logits = stack_columns(
        {str(model.model_id): model.logit() for model in models},
        "metric",
        "metric_value",
    )
    return {
        int(row.metric): row.auc
        for row in area_under_roc(events.select("is_cheater", logits)).collect()
    }


def _model_to_df(spark: SparkSession, model: Model) -> DataFrame:
    terms = array(
        *(
            record(metric=metric, center=center, weight=weight)
            for metric, center, weight in model.terms
        )
    )
    return _create_single_row_df(
        spark,
        SCORING_MODELS_SCHEMA,
        model.model_id,
        None,
        model.intercept,
        model.cutoff,
        terms,
    )


def _create_single_row_df(
    spark: SparkSession, schema: Columns, *values: Column | object
) -> DataFrame:
    columns = (
        lit(value).cast(schema[name]).alias(name)
        for name, value in zip(schema, values, strict=True)
    )
    return spark.range(1, numPartitions=1).select(*columns)


def model_retrain_release(
    spark: SparkSession,
    data_dir: str,
    split_date: date = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Retrain on verdicts before ``split_date``; report test AUC against the live model and the deployment decision."""
    saved = read_input(spark, data_dir, "scoring_models")
    path = model_path or new_scratch_path(spark, "scoring-models")
    return release_model(
        read_events(spark, data_dir),
        read_reviews(spark, data_dir),
        saved,
        split_date,
        path,
    )
