"""Tests for set similarity and nearest-neighbour search against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from matchlens.operators import neighbours, similarity
from matchlens.operators.neighbours import nearest_neighbours
from matchlens.operators.similarity import choose_lsh_params, find_similar_sets
from matchlens.plans.routes import find_shared_routes, scripted_route_pairs
from tests.support import (
    data_dir,
    event,
    events,
    create_df,
    collect_sorted_rows,
    run_sql_in_duckdb,
)

POINTS_SCHEMA = {"id": "int", "point": "array<double>"}


def test_similar_sets_have_no_false_positives_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SETS_PER_TILE", 3)
    rng = random.Random(1)
    base_sets = [rng.sample(range(num_pages * 40), 12) for num_pages in (1, 1, 3, 3)]
    sets = {
        owner: set(rng.sample(rng.choice(base_sets), rng.choice((3, 10, 11, 12))))
        for owner in range(80)
    }
    items = [
        (owner, *divmod(item, 40))
        for owner, members in sets.items()
        for item in [*members, *members]
    ]
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 4
        and 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    }

    items_df = create_df(spark, {"owner": "int", "page": "int", "item": "int"}, items)
    actual = collect_sorted_rows(
        find_similar_sets(items_df, Fraction(7, 10), min_size=4)
    )
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected) > 100
    assert set(actual) <= expected


@pytest.mark.parametrize("sets", [0, 10**4, 10**10])
def test_lsh_params_meet_target_miss_rate_at_any_scale(sets):
    num_bands, hashes_per_band = choose_lsh_params(sets, 0.7, miss_rate=0.01)
    assert (
        (1 - 0.7**hashes_per_band) ** num_bands
        <= 0.01
        < (1 - 0.7**hashes_per_band) ** (num_bands - 1)
    )


def test_grid_cells_on_different_pages_do_not_collide(spark):
    def make_route_events(session_id: str, start_x: float) -> list[dict]:
        return [
            event(
                session_id=session_id, position_x=start_x + 10 * step, position_y=-0.5
            )
            for step in range(8)
        ]

    events_df = events(
        spark,
        *make_route_events("here", 1250.0),
        *make_route_events("same", 1259.9),
        *make_route_events("a page further", 1250.0 + 2560)
    )
    assert collect_sorted_rows(find_shared_routes(events_df)) == [
        ("ann", "here", "ann", "same", 8, 1.0)
    ]


def test_sample_route_pairs_have_no_false_positives_and_high_recall(spark):
    actual = collect_sorted_rows(scripted_route_pairs(spark, data_dir("sf0.01")))
    expected = collect_sorted_rows(
        run_sql_in_duckdb("alike_routes", data_dir("sf0.01"))
    )
    assert set(actual) <= set(expected)
    assert len(actual) >= 0.9 * len(expected) > 0


def test_nearest_neighbours_are_exact_across_cells_and_duplicate_points(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_SHARD_QUERIES", 5)
    rng = np.random.default_rng(1)
    candidates = np.vstack([rng.normal(size=(600, 3)).round(1), np.zeros((300, 3))])
    queries = np.vstack([rng.normal(scale=3, size=(80, 3)), np.zeros((20, 3))])
    queries_df, candidates_df = (
        create_df(spark, POINTS_SCHEMA, enumerate(points.tolist()))
        for points in (queries, candidates)
    )

    actual = collect_sorted_rows(
        nearest_neighbours(queries_df, candidates_df, count=5, cell_size=8),
        "id",
        "place",
        "neighbour",
        "distance",
    )
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    assert [row[3] for row in actual] == pytest.approx(
        np.sort(distances)[:, :5].ravel()
    )
    assert all(
        distance == pytest.approx(distances[query_id, neighbour_id])
        for query_id, _, neighbour_id, distance in actual
    )
    assert len(
        {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual}
    ) == len(actual)


@pytest.mark.parametrize("available", [0, 2])
def test_returns_all_candidates_when_fewer_than_requested(spark, available):
    candidates_df = create_df(
        spark, POINTS_SCHEMA, [(i, [float(i)]) for i in range(available)]
    )
    assert (
        nearest_neighbours(
            create_df(spark, POINTS_SCHEMA, [(0, [5.0])]), candidates_df, count=5
        ).count()
        == available
    )
