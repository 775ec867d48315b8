"""Tests comparing graph operators and analyses with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from matchlens.operators.graph import connected_components, count_partners
from matchlens.plans.networks import suspicion_spread
from matchlens.session import session_settings
from tests import awkward
from tests.support import (
    assert_rows_close,
    create_df,
    collect_sorted_rows,
    run_sql_in_duckdb,
)

MEMBERSHIPS_SCHEMA = {"member": "string", "club": "int"}


@pytest.mark.parametrize("chunk_edges", [1, 1000])
def test_connected_components_handles_long_chains_and_large_groups(spark, chunk_edges):
    chain = [f"p{i:03}" for i in range(60)]
    random.Random(1).shuffle(chain)
    chain_rows = [
        (member, group_id)
        for group_id, pair in enumerate(pairwise(chain))
        for member in pair
    ]
    large_group_rows = [(f"q{i:03}", -1) for i in range(200)]
    memberships_df = create_df(
        spark,
        MEMBERSHIPS_SCHEMA,
        [*chain_rows, *large_group_rows, *large_group_rows, ("alone", -2)],
    )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": chunk_edges}
    ):
        components_df = connected_components(memberships_df, ["club"], chunk_edges)
    expected = {member: "p000" for member in chain} | {
        member: "q000" for member, _ in large_group_rows
    }
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("crowd_size", [1, 6, 1000])
def test_counts_distinct_partners_across_small_and_large_groups(spark, crowd_size):
    rng = random.Random(2)
    memberships = {
        (f"p{rng.randrange(60)}", int(rng.expovariate(0.1))) for _ in range(170)
    }
    partners = defaultdict(set)
    for member, group_id in memberships:
        partners[member] |= {
            other
            for other, other_group_id in memberships
            if other_group_id == group_id and other != member
        }

    counts_df = count_partners(
        create_df(spark, MEMBERSHIPS_SCHEMA, memberships), ["club"], crowd_size
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (member, len(others)) for member, others in partners.items() if others
    )


def test_suspicion_spread_matches_twenty_brute_force_iterations(spark, tmp_path):
    input_dir = awkward.write_input_tables(tmp_path, seed=2)
    verdicts = defaultdict(list)
    shared_match_counts = defaultdict(dict)
    for player, is_cheater in collect_sorted_rows(
        run_sql_in_duckdb("session_verdicts", input_dir), "player_id", "is_cheater"
    ):
        verdicts[player].append(is_cheater)
    for player, teammate, match_count in collect_sorted_rows(
        run_sql_in_duckdb("teammate_pairs", input_dir)
    ):
        shared_match_counts[player][teammate] = match_count
    players = set(
        run_sql_in_duckdb("flagged_events", input_dir)["player_id"]
        .drop_null()
        .to_pylist()
    )
    seed_scores = {
        player: sum(verdicts[player]) / max(len(verdicts[player]), 1)
        for player in players
    }

    def compute_next_score(player: str, scores: dict[str, float]) -> float:
        edge_weights = shared_match_counts[player]
        if not edge_weights:
            return seed_scores[player]
        return 0.15 * seed_scores[player] + 0.85 * sum(
            scores[teammate] * weight for teammate, weight in edge_weights.items()
        ) / sum(edge_weights.values())

    scores = seed_scores
    for _ in range(20):
        scores = {player: compute_next_score(player, scores) for player in players}
    expected = sorted(
        (player, len(shared_match_counts[player]), seed_scores[player], scores[player])
        for player in players
    )
    assert_rows_close(collect_sorted_rows(suspicion_spread(spark, input_dir)), expected)
