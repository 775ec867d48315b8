"""Tests for retraining and deploying the event model."""

from datetime import date

import numpy as np
import pytest

from matchlens.learning.release import (
    label_events,
    model_retrain_release,
    release_model,
)
from matchlens.learning.scoring import load_models, score_with_live_model
from matchlens.schemas import METRICS, SCORING_MODELS_SCHEMA, SESSION_REVIEWS_SCHEMA
from matchlens.sources.dataset import read_events, read_reviews
from tests.support import (
    DAY,
    timestamp_at,
    data_dir,
    event,
    events,
    create_df,
    collect_sorted_rows,
)

SPLIT_DATE = date(2025, 3, 11)


def test_log_loss_and_auc_match_numpy(spark):
    input_dir = data_dir("sf0.01")
    report = model_retrain_release(spark, input_dir).first()
    pdf = label_events(
        read_events(spark, input_dir), read_reviews(spark, input_dir), SPLIT_DATE
    ).toPandas()
    features = pdf[list(METRICS)].to_numpy(float)
    is_cheater = pdf.is_cheater.values
    is_train = pdf.is_training.values
    assert (report.train_rows, report.test_rows) == (is_train.sum(), (~is_train).sum())

    logits = (
        report.intercept + np.nan_to_num(features - report.centers) @ report.weights
    )
    pairwise_signs = np.sign(
        logits[~is_train & is_cheater, None] - logits[~is_train & ~is_cheater]
    )
    assert report.new_auc == pytest.approx((pairwise_signs.mean() + 1) / 2, abs=1e-6)

    def log_loss(train_logits: np.ndarray) -> float:
        return np.logaddexp(
            0, np.where(is_cheater[is_train], -train_logits, train_logits)
        ).mean()

    scaled = np.nan_to_num(
        (features - np.nanmean(features, 0)) / np.nanstd(features, 0)
    )
    x_train = np.c_[scaled, np.isnan(features), np.ones(len(pdf))][is_train]
    coefficients = np.zeros(11)
    for _ in range(100):
        probabilities = (1 + np.tanh(x_train @ coefficients / 2)) / 2
        hessian = x_train.T * (
            probabilities * (1 - probabilities)
        ) @ x_train + 1e-3 * np.eye(11)
        coefficients -= 0.2 * np.linalg.solve(
            hessian, x_train.T @ (probabilities - is_cheater[is_train])
        )
    assert log_loss(logits[is_train]) == pytest.approx(
        log_loss(x_train @ coefficients), abs=0.001
    )


@pytest.mark.parametrize(
    ("live_weight", "live_auc", "scorer"), [(-1.0, 0.0, 2), (1.0, 1.0, 1)]
)
def test_new_model_is_deployed_only_if_auc_improves(
    spark, tmp_path, live_weight, live_auc, scorer
):
    events_df = events(
        spark,
        *(
            event(n, session_id=f"s{n}", accuracy=0.8 if n % 2 else 0.3)
            for n in range(4)
        ),
    )
    review_rows = [
        (n, "ann", f"s{n}", timestamp_at(DAY * (n // 2)), n % 2 == 1, None)
        for n in range(4)
    ]
    late_reversal = (9, "ann", "s1", timestamp_at(DAY), False, None)
    live_model_row = (
        1,
        timestamp_at(0),
        0.0,
        0.5,
        [{"metric": "accuracy", "center": 0, "weight": live_weight}],
    )
    saved_models_df = create_df(spark, SCORING_MODELS_SCHEMA, [live_model_row])
    reviews_df = create_df(spark, SESSION_REVIEWS_SCHEMA, [*review_rows, late_reversal])
    path = str(tmp_path / "models")

    report_df = release_model(
        events_df,
        reviews_df,
        saved_models_df,
        SPLIT_DATE,
        path,
        now=timestamp_at(2 * DAY),
    )
    columns = (
        "train_rows",
        "test_rows",
        "live_model_id",
        "new_auc",
        "live_auc",
        "deployed",
    )
    assert collect_sorted_rows(report_df, *columns) == [
        (2, 2, 1, 1.0, live_auc, scorer == 2)
    ]
    models = sorted(
        load_models(spark.read.parquet(path)), key=lambda model: model.model_id
    )
    assert len(models) == 2 and models[:1] == load_models(saved_models_df)
    assert collect_sorted_rows(
        score_with_live_model(events(spark, event(3 * DAY)), models), "model_id"
    ) == [(scorer,)]
