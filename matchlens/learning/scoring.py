"""Batch and streaming event scoring with saved logistic regression models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlens.functions.columns import (
    first_match,
    logistic,
    record,
    sum_of,
    explode_structs,
)
from matchlens.functions.times import ALL_DAYS, DayRange
from matchlens.plans.evaluation import area_under_roc
from matchlens.plans.features import with_feature_date
from matchlens.plans.verdicts import session_verdicts
from matchlens.schemas import METRICS, PLAYER_DAY_KEYS, SESSION_KEYS, to_ddl
from matchlens.sources.dataset import (
    read_events,
    read_input,
    read_reviews,
    stream_input,
)
from matchlens.sources.folders import materialise
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import ByDate, Table
from matchlens.streaming.job import BY_ARRIVAL_DAY, StreamJob, run_once

_SUMMARY_SCHEMA = {
    "model_id": "bigint",
    "events": "bigint",
    "flagged_events": "bigint",
    "avg_score": "double",
    "max_score": "double",
}
DAILY_SCORES = {
    "model_id": "bigint",
    "feature_date": "date",
    "player_id": "string",
} | _SUMMARY_SCHEMA

# The model table is configuration that is collected to the driver, so this setting caps its row count.
MAX_MODELS_SETTING = "spark.matchlens.maxModels"
_MODELS_PER_SCAN = 20


@dataclass(frozen=True)
class Model:
    """A saved model. Its score is a column expression, so scoring needs neither a join nor a Python UDF."""

    model_id: int
    deployed_micros: int | None
    intercept: float
    cutoff: float
    terms: Sequence[tuple[str | None, float | None, float | None] | None]

    def score(self) -> Column:
        """Return an event's score, from 0 to 1."""
        return logistic(self.logit())

    def logit(self) -> Column:
        """Return an event's log odds, ignoring null metric values and terms with a null field or unknown metric."""
        valid_terms = (
            term
            for term in self.terms
            if term and None not in tuple(term) and term[0] in METRICS
        )
        weighted = (
            zeroifnull(weight * (col(metric) - center))
            for metric, center, weight in valid_terms
        )
        return sum_of([lit(self.intercept), *weighted])


def load_models(saved: DataFrame) -> list[Model]:
    """Collect a model table to the driver as ``Model`` objects."""
    max_models = int(saved.sparkSession.conf.get(MAX_MODELS_SETTING, "1000"))
    rows = saved.select(
        "model_id", unix_micros("deployed_at"), "intercept", "cutoff", "terms"
    ).take(max_models + 1)
    if len(rows) > max_models:
        raise ValueError(
            f"the model table has more than {max_models} rows; pass fewer, or raise {MAX_MODELS_SETTING}"
        )
    return [Model(*row) for row in rows]


def summarise_scores(
    events: DataFrame, models: Sequence[Model], keys: Sequence[str]
) -> DataFrame:
    """Aggregate each model's total and flagged event counts, mean score and maximum score by ``keys``."""
    if not models:
        return (
            events.select(*keys)
            .limit(0)
            .to(
                StructType.fromDDL(
                    to_ddl(dict(events.select(*keys).dtypes) | _SUMMARY_SCHEMA)
                )
            )
        )

    def build_summary(model: Model) -> Column:
        score = model.score()
        return record(
            model_id=lit(model.model_id).cast("long"),
            events=count("*"),
            flagged_events=count_if(score > model.cutoff),
            avg_score=avg(score),
            max_score=F.max(score),
        )

    summaries = (
        events.groupBy(*keys).agg(explode_structs(map(build_summary, batch)))
        for batch in batched(models, _MODELS_PER_SCAN)
    )
    return reduce(DataFrame.union, summaries)


def score_table(lakehouse: Lakehouse) -> Table:
    """Return the daily score table, which has one row per model, player and day."""
    return lakehouse.table(
        "silver", "model_scores_daily", DAILY_SCORES, ByDate("feature_date")
    )


def write_daily_scores(
    lakehouse: Lakehouse, saved: DataFrame, day_range: DayRange = ALL_DAYS
) -> Table:
    """Write daily scores for every saved model, deployed or not, and return the score table."""
    table = score_table(lakehouse).create()
    table.replace(
        summarise_scores(
            with_feature_date(lakehouse.read_events(day_range)),
            load_models(saved),
            PLAYER_DAY_KEYS,
        )
    )
    return table


def backtest_models(
    events: DataFrame, saved: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Evaluate each model on labelled sessions. Any flagged event flags its session; ``auc`` ranks by mean score."""
    scores = summarise_scores(events, load_models(saved), SESSION_KEYS)
    labelled = materialise(scores.join(session_verdicts(reviews), SESSION_KEYS))
    auc_df = area_under_roc(
        labelled.withColumnsRenamed({"model_id": "metric", "avg_score": "metric_value"})
    )
    is_flagged = col("flagged_events") > 0
    is_cheater = col("is_cheater")
    confusion_df = labelled.groupBy("model_id").agg(
        count_if(is_flagged & is_cheater).alias("true_pos"),
        count_if(is_flagged & ~is_cheater).alias("false_pos"),
        count_if(~is_flagged & is_cheater).alias("false_neg"),
        count_if(~is_flagged & ~is_cheater).alias("true_neg"),
        try_divide(count_if(is_flagged & is_cheater), count_if(is_flagged)).alias(
            "flag_precision"
        ),
        try_divide(count_if(is_flagged & is_cheater), count_if(is_cheater)).alias(
            "flag_recall"
        ),
    )
    return confusion_df.join(
        auc_df.select(col("metric").alias("model_id"), "auc"), "model_id"
    )


def score_with_live_model(events: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score each event with the latest model deployed as of its arrival time, or return nulls if there was none."""
    deployed = [model for model in models if model.deployed_micros is not None]
    deployed.sort(
        key=lambda model: (model.deployed_micros, model.model_id), reverse=True
    )
    arrival_micros = unix_micros("event_received")
    prediction = first_match(
        (
            arrival_micros >= model.deployed_micros,
            record(model_id=model.model_id, score=model.score(), cutoff=model.cutoff),
        )
        for model in deployed
    )
    return events.withColumn(
        "live",
        prediction.cast("struct<model_id: bigint, score: double, cutoff: double>"),
    ).select(
        "event_id",
        "event_time",
        "event_received",
        "player_id",
        "live.model_id",
        "live.score",
        (col("live.score") > col("live.cutoff")).alias("is_flagged"),
    )


def start_model_scoring(
    events: DataFrame, job: StreamJob, saved: DataFrame
) -> list[StreamingQuery]:
    """Append every event's score to ``event_scores``.

    The model table is read once at startup. A model scheduled for future deployment takes effect at that time.
    """
    return [
        job.log_to(
            "silver",
            "event_scores",
            score_with_live_model(events, load_models(saved)),
            BY_ARRIVAL_DAY,
        )
    ]


def model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored events with every saved model and aggregate by player-day for model comparison."""
    lakehouse = Lakehouse.scratch(spark, read_events(spark, data_dir))
    return write_daily_scores(
        lakehouse, read_input(spark, data_dir, "scoring_models")
    ).read()


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and ROC AUC for every saved model, to decide which one to deploy."""
    saved = read_input(spark, data_dir, "scoring_models")
    return backtest_models(
        read_events(spark, data_dir), saved, read_reviews(spark, data_dir)
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed event with the model that was live when it arrived."""
    start = partial(
        start_model_scoring, saved=read_input(spark, data_dir, "scoring_models")
    )
    return run_once(start, stream_input(spark, data_dir, "raw_events")).read_log(
        "silver", "event_scores"
    )
