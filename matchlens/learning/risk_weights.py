"""Learn the risk score's term weights from verdicts instead of setting them manually."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from matchlens.functions.columns import logistic, present, record, sum_of
from matchlens.functions.risk import risk_terms
from matchlens.plans.features import player_days
from matchlens.plans.verdicts import labelled_player_days
from matchlens.schemas import PLAYER_DAY_KEYS
from matchlens.sources.dataset import read_events, read_reviews
from matchlens.sources.folders import materialise, new_scratch_path

log = logging.getLogger(__name__)


def _terms_with_intercept() -> dict[str, Column]:
    return {**risk_terms(), "intercept": lit(1.0)}


def fit_risk_weights(player_days_df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression on labelled player-days and return one row per term with its weight.

    Minimises mean logistic loss plus ``l2_penalty`` times the squared weights. The intercept is not penalised.
    Weights are null unless both classes are present.
    """
    inputs = array(*risk_terms().values()).alias("terms"), col("is_cheater").cast(
        "double"
    ).alias("label")
    training_df = materialise(
        player_days_df.filter(present("risk_score")).select(*inputs)
    )
    n_rows, n_cheaters = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    weights = dict.fromkeys(_terms_with_intercept())
    if 0 < n_cheaters < n_rows:
        # Spark's L2 penalty is half of regParam times the squared weights.
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-12, maxIter=500
        )
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("terms"))
        )
        weights = dict(
            zip(
                weights,
                [*model.coefficients.toArray().tolist(), model.intercept],
                strict=True,
            )
        )
    weight_structs = (
        record(
            term=term,
            weight=lit(weight).cast("double"),
            training_rows=lit(n_rows).cast("long"),
        )
        for term, weight in weights.items()
    )
    return player_days_df.sparkSession.tvf.inline(array(*weight_structs))


def load_risk_weights(spark: SparkSession, path: str) -> DataFrame:
    """Load saved risk weights from Parquet."""
    return spark.read.schema(
        "term string, weight double, training_rows bigint"
    ).parquet(path)


def with_learned_risk(player_days_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``cheat_probability``, the logistic score under the learned weights, or null if the weights are null."""
    terms = _terms_with_intercept()
    term_weights = dict(weights.select("term", "weight").take(len(terms)))
    logit = sum_of(value * lit(term_weights[term]) for term, value in terms.items())
    return player_days_df.withColumn("cheat_probability", logistic(logit))


def risk_weight_refit(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit the weights of the risk score's four terms to moderator verdicts, then save and return them."""
    path = model_path or new_scratch_path(spark, "risk-weights")
    player_days_df = labelled_player_days(
        read_events(spark, data_dir), read_reviews(spark, data_dir)
    )
    fit_risk_weights(player_days_df).write.parquet(path)
    log.info("saved the risk weights to %s", path)
    return load_risk_weights(spark, path)


def learned_risk_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Refit the weights and return each player-day's cheat probability alongside the manually weighted risk score."""
    weights = risk_weight_refit(spark, data_dir, model_path)
    scored = with_learned_risk(player_days(read_events(spark, data_dir)), weights)
    return scored.select(*PLAYER_DAY_KEYS, "risk_score", "cheat_probability")
