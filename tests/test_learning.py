"""Model tests: compare with NumPy where an exact result exists, otherwise check holdout metrics."""

import random
from collections import Counter

import numpy as np
import pytest

from matchlens.learning.behaviour import (
    cheater_lookalikes,
    cluster_styles,
    flag_outlier_profiles,
    multivariate_outliers,
    play_style_clusters,
)
from matchlens.learning.classifiers import (
    TRAINING_CUTOFF,
    cheat_classifier,
    cheat_type_classifier,
    classify_sessions,
    label_sessions,
    verdict_label,
)
from matchlens.learning.discovery import propose_rules, compute_session_signals
from matchlens.learning.parameters import load_parameters
from matchlens.learning.risk_weights import fit_risk_weights
from matchlens.learning.scoring import model_backtest, model_batch_scoring
from matchlens.plans.verdicts import labelled_player_days
from matchlens.schemas import METRICS, SESSION_KEYS, SESSION_REVIEWS_SCHEMA
from tests import awkward
from tests.support import (
    DAY,
    timestamp_at,
    data_dir,
    event,
    events,
    create_df,
    collect_sorted_rows,
    run_sql_in_duckdb,
)

PROFILES_SCHEMA = {
    "player_id": "string",
    "session_id": "string",
    **dict.fromkeys(METRICS, "double"),
    "is_cheater": "boolean",
}


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark, tmp_path) -> str:
    return (
        data_dir("sf0.01")
        if request.param == "sample"
        else awkward.write_input_tables(tmp_path, seed=4)
    )


@pytest.fixture
def model_path(tmp_path) -> str:
    return str(tmp_path / "model")


def load_session_profiles(input_dir: str) -> dict[tuple, np.ndarray]:
    return {
        row[:2]: np.array(row[2:])
        for row in collect_sorted_rows(run_sql_in_duckdb("session_profiles", input_dir))
    }


def load_session_verdicts(
    input_dir: str, column: str = "is_cheater"
) -> dict[tuple, object]:
    return {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_sql_in_duckdb("session_verdicts", input_dir), *SESSION_KEYS, column
        )
    }


def test_lookalikes_are_nearest_unlabelled_sessions(spark, folder):
    profiles = load_session_profiles(folder)
    verdicts = load_session_verdicts(folder)
    stddev = np.std(list(profiles.values()), axis=0)
    unlabelled = np.array(
        [profile for session, profile in profiles.items() if session not in verdicts]
    )
    cheaters = [session for session in profiles if verdicts.get(session)]
    nearest_distances = [
        np.sort(np.linalg.norm((unlabelled - profiles[session]) / stddev, axis=1))[:5]
        for session in cheaters
    ]

    actual = collect_sorted_rows(cheater_lookalikes(spark, folder))
    assert [row[:3] for row in actual] == [
        (*session, rank) for session in cheaters for rank in range(1, 6)
    ]
    assert [row[5] for row in actual] == pytest.approx(
        np.concatenate(nearest_distances)
    )
    assert not {row[3:5] for row in actual} & verdicts.keys()


def test_outlier_distances_match_numpy(spark, folder):
    profiles = load_session_profiles(folder)
    verdicts = load_session_verdicts(folder)
    baseline = np.array(
        [
            profile
            for session, profile in profiles.items()
            if verdicts.get(session) is False
        ]
    )
    centred = np.array(list(profiles.values())) - baseline.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(baseline.T)) * centred).sum(axis=1)

    *_, in_baseline, distances, flags = zip(
        *collect_sorted_rows(multivariate_outliers(spark, folder)), strict=True
    )
    assert sum(in_baseline) == len(baseline)
    assert distances == pytest.approx(expected)
    assert list(flags) == list(expected > 20.5)


@pytest.mark.parametrize(
    ("cleared", "is_collinear"), [(0, False), (5, False), (30, True)]
)
def test_distances_are_null_for_small_or_singular_baseline(
    spark, model_path, cleared, is_collinear
):
    points = np.random.default_rng(1).normal(size=(31, 5))
    if is_collinear:
        points[:, 4] = 1000 * points[:, 0] - points[:, 1]
    rows = [
        ("ann", str(i), *point, i >= cleared) for i, point in enumerate(points.tolist())
    ]
    flagged_df = flag_outlier_profiles(
        create_df(spark, PROFILES_SCHEMA, rows), model_path
    )
    assert set(collect_sorted_rows(flagged_df, "distance_squared", "is_outlier")) == {
        (None, None)
    }


@pytest.fixture
def league(spark, tmp_path) -> str:
    """Write a five-class dataset with nulls, outliers and duplicates, split evenly into train and test by review time."""
    rng = random.Random(5)
    overrides_by_cheat_type = {
        None: {},
        "aimbot": {"accuracy": 0.8},
        "speedhack": {"movement_speed": 14.0},
        "wallhack": {"view_angle_change": 70.0},
        "other": {"headshot_ratio": 0.55},
    }
    event_rows = [
        event(player_id=None),
        event(session_id=None),
        {"event_received": timestamp_at(0)},
    ]
    reviews = []
    for i, cheat_type in enumerate([*overrides_by_cheat_type] * 40):
        for _ in range(6):
            base_event = event(
                session_id=str(i),
                reaction_time_ms=rng.randint(200, 300),
                **overrides_by_cheat_type[cheat_type],
            )
            row = base_event | {
                name: base_event[name] * rng.uniform(0.9, 1.1)
                for name in METRICS
                if name != "reaction_time_ms"
            }
            event_rows += [
                row
                | rng.choice(
                    [{"accuracy": None}, {"movement_speed": 999.0}, *[{}] * 40]
                )
            ] * 2
        reviews.append(
            (
                i,
                "ann",
                str(i),
                timestamp_at(i % 2 * DAY),
                cheat_type is not None,
                cheat_type,
            )
        )
    return awkward.write_input_tables(
        tmp_path, seed=5, raw_events=event_rows, session_reviews=reviews
    )


def test_classifiers_learn_synthetic_cheats_from_noisy_data(spark, league):
    cheat_types = load_session_verdicts(league, "cheat_type")
    predicted = [
        row
        for row in collect_sorted_rows(cheat_type_classifier(spark, league))
        if row[2] == "test"
    ]
    assert len(predicted) == 100
    assert (
        np.mean([row[3] == (cheat_types[row[:2]] or "clean") for row in predicted])
        >= 0.95
    )

    scored = [
        row
        for row in collect_sorted_rows(cheat_classifier(spark, league))
        if row[2] == "test"
    ]
    assert (
        np.mean([(row[3] > 0.5) == bool(cheat_types[row[:2]]) for row in scored])
        >= 0.95
    )


@pytest.mark.parametrize("is_sample", [True, False])
def test_play_style_clusters_are_compact_and_centroids_are_saved(
    spark, league, model_path, is_sample
):
    input_dir = data_dir("sf0.01") if is_sample else league
    points = np.array(list(load_session_profiles(input_dir).values()))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    actual = collect_sorted_rows(play_style_clusters(spark, input_dir, model_path))
    clusters = np.array([row[2] for row in actual])
    distances = np.array([row[3] for row in actual])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (distances**2).sum() <= 0.4 * (points**2).sum()
    assert load_parameters(spark, model_path)["cluster_means"] == pytest.approx(
        centroids
    )


@pytest.mark.parametrize("kinds", [0, 1, 2])
def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(
    spark, model_path, kinds
):
    rows = [
        ("ann", f"{kind}-{i}", *[float(kind)] * 5, None)
        for kind in range(kinds)
        for i in range(3)
    ]
    clustered = collect_sorted_rows(
        cluster_styles(create_df(spark, PROFILES_SCHEMA, rows), model_path),
        "cluster_id",
        "distance",
    )
    assert len(set(clustered)) == kinds
    assert [distance for _, distance in clustered] == [0.0] * len(rows)


def test_scoring_and_backtest_are_empty_without_saved_models(spark, tmp_path):
    input_dir = awkward.write_input_tables(tmp_path, seed=4, scoring_models=[])
    assert (
        collect_sorted_rows(model_batch_scoring(spark, input_dir))
        == collect_sorted_rows(model_backtest(spark, input_dir))
        == []
    )


def test_weights_are_null_for_single_class_training_data(spark):
    reviews_df = create_df(
        spark, SESSION_REVIEWS_SCHEMA, [(1, "ann", "s1", timestamp_at(0), True, None)]
    )
    weights_df = fit_risk_weights(
        labelled_player_days(events(spark, event()), reviews_df)
    )
    assert collect_sorted_rows(weights_df, "weight", "training_rows") == [(None, 1)] * 5


def test_cheat_classifier_meets_minimum_holdout_auc(spark):
    verdicts = load_session_verdicts(data_dir("sf0.1"))
    scored = collect_sorted_rows(cheat_classifier(spark, data_dir("sf0.1")))
    holdout = [(verdicts[row[:2]], row[3]) for row in scored if row[2] == "test"]
    cheater_scores, clean_scores = (
        np.array([score for verdict, score in holdout if verdict is label])
        for label in (True, False)
    )
    assert all(0 <= row[3] <= 1 for row in scored)
    assert (1 + np.sign(cheater_scores[:, None] - clean_scores).mean()) / 2 >= 0.88


def test_cheat_type_classifier_meets_minimum_macro_recall(spark):
    verdicts = load_session_verdicts(data_dir("sf0.1"))
    cheat_types = load_session_verdicts(data_dir("sf0.1"), "cheat_type")
    scored = collect_sorted_rows(cheat_type_classifier(spark, data_dir("sf0.1")))
    holdout = [
        (cheat_types[row[:2]] if verdicts[row[:2]] else "clean", row[3])
        for row in scored
        if row[2] == "test"
    ]
    recalls = [
        holdout.count((label, label)) / size
        for label, size in Counter(label for label, _ in holdout).items()
    ]
    assert len(recalls) == 5
    assert np.mean(recalls) >= 0.6


def test_training_labels_ignore_reviews_after_cutoff(spark):
    events_df = events(
        spark,
        *(
            event(session_id=session_id)
            for session_id in ("overturned", "recent", "unseen")
        ),
    )
    verdicts = [
        ("overturned", 0, True),
        ("overturned", DAY, False),
        ("recent", 0, None),
        ("recent", DAY / 2, False),
    ]
    rows = [
        (i, "ann", session_id, timestamp_at(seconds), verdict, None)
        for i, (session_id, seconds, verdict) in enumerate(verdicts)
    ]
    labelled_df = label_sessions(
        events_df,
        create_df(spark, SESSION_REVIEWS_SCHEMA, rows),
        verdict_label(),
        TRAINING_CUTOFF,
    )
    assert collect_sorted_rows(labelled_df, "session_id", "split", "label") == [
        ("overturned", "train", "cheater"),
        ("recent", "test", "clean"),
        ("unseen", "unlabelled", None),
    ]


@pytest.mark.parametrize(
    ("verdicts", "possible"),
    [([], {None}), ([True], {"cheater"}), ([True, False], {"cheater", "clean"})],
)
def test_sessions_with_null_metrics_are_scored_with_few_or_no_labels(
    spark, model_path, verdicts, possible
):
    events_df = events(
        spark, *(event(session_id=str(i), **dict.fromkeys(METRICS)) for i in range(3))
    )
    rows = [
        (i, "ann", str(i), timestamp_at(0), verdict, None)
        for i, verdict in enumerate(verdicts)
    ]
    scored_df = classify_sessions(
        events_df,
        create_df(spark, SESSION_REVIEWS_SCHEMA, rows),
        verdict_label(),
        TRAINING_CUTOFF,
        model_path,
    )
    predicted = [label for (label,) in collect_sorted_rows(scored_df, "predicted")]
    assert len(predicted) == 3
    assert set(predicted) <= possible


def test_discovery_detects_teleports_despite_normal_reported_speed(spark):
    actual_speeds = {f"human{i}": 4.0 for i in range(40)} | {
        f"ghost{i}": 80.0 for i in range(5)
    }
    event_rows = (
        event(seconds, player_id=player, position_x=seconds * actual_speeds[player])
        for player in actual_speeds
        for seconds in range(10)
    )
    events_df = events(
        spark, *(row | {"position_y": 0.0, "position_z": 0.0} for row in event_rows)
    )
    reviews_df = create_df(
        spark,
        SESSION_REVIEWS_SCHEMA,
        [(n, f"human{n}", "s1", timestamp_at(0), False, None) for n in range(20)],
    )
    proposals_df = propose_rules(compute_session_signals(events_df, reviews_df))
    assert collect_sorted_rows(
        proposals_df, "proposed_rule", "players", "resembles"
    ) == [("impossible_move_share > 0.0", 5, None)]


def test_discovery_proposes_rule_for_cheat_within_existing_thresholds(spark):
    rng = random.Random(1)

    def make_session_events(player: str, is_bot: bool) -> list[dict]:
        reaction_times = (
            rng.randint(110, 112) if is_bot else rng.randint(180, 320)
            for _ in range(12)
        )
        return [
            event(player_id=player, reaction_time_ms=ms, accuracy=rng.uniform(0.2, 0.4))
            for ms in reaction_times
        ]

    is_bot_by_player = {f"human{i}": False for i in range(300)} | {
        f"bot{i}": True for i in range(15)
    }
    events_df = events(
        spark,
        *(
            row
            for player, is_bot in is_bot_by_player.items()
            for row in make_session_events(player, is_bot)
        ),
    )
    clean_reviews = [
        (i, f"human{i}", "s1", timestamp_at(0), False, None) for i in range(150)
    ]
    signals_df = compute_session_signals(
        events_df, create_df(spark, SESSION_REVIEWS_SCHEMA, clean_reviews)
    )

    top_proposal = propose_rules(signals_df).orderBy("lift", ascending=False).first()
    assert (top_proposal.players, top_proposal.cleared_sessions) == (15, 0)
    assert {
        is_bot_by_player[player]
        for (player,) in collect_sorted_rows(
            signals_df.filter(top_proposal.proposed_rule), "player_id"
        )
    } == {True}
