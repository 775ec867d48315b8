import random

import numpy as np
import pyarrow as pa
import pytest

from matchlens.llm import near_duplicates
from matchlens.llm.batches import list_array, lengths_to_offsets
from matchlens.llm.minhash import MinMaxHash
from matchlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from matchlens.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, create_df, collect_sorted_rows


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate near-duplicates around the similarity threshold, edit chains and texts with a shared passage."""
    texts = []
    for _ in range(6):
        original = generate_text(rng, 150)
        texts += [mutate_text(rng, original, rng.randint(2, 4)) for _ in range(15)]
        for _ in range(10):
            texts.append(mutate_text(rng, texts[-1], 3))
    passage = generate_text(rng, 100)
    texts += [f"{passage} {generate_text(rng, rng.randint(14, 40))}" for _ in range(40)]
    return rng.sample(texts * 2, len(texts) + 20)


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *generate_near_duplicates(random.Random(1)),
        ],
    )
    grouped = group_near_duplicates(
        with_conflicting_columns(docs, "id", "size", "group", "kept")
    )
    assert_same_rows(
        grouped, run_reference_sql("near_duplicate_groups", documents=docs)
    )


def test_finds_all_matches_in_single_bucket_with_unrelated_leader(spark):
    class SingleBucketHasher(MinMaxHash):
        def sketches(self, texts):
            size, digest, _ = super().sketches(texts).flatten()
            buckets = list_array(
                np.zeros(len(texts), np.int64), np.arange(len(texts) + 1)
            )
            return pa.StructArray.from_arrays(
                [size, digest, buckets], ["size", "digest", "buckets"]
            )

    docs = documents(
        spark, ["the shortest text leads", *generate_near_duplicates(random.Random(2))]
    )
    grouped = group_near_duplicates(
        docs, hasher=SingleBucketHasher(), tile_shingles=20_000
    )
    assert_same_rows(
        grouped, run_reference_sql("near_duplicate_groups", documents=docs)
    )


def test_threshold_uses_exact_similarity_of_full_texts(spark):
    at_threshold = [make_numbered_words(0, 34), make_numbered_words(0, 44)]
    below_threshold = [make_numbered_words(100, 403), make_numbered_words(100, 504)]
    shared_prefix = [
        make_numbered_words(1000, 61_000)
        + " "
        + make_numbered_words(start, start + 30_000)
        for start in (10**5, 10**6)
    ]
    grouped = group_near_duplicates(
        documents(spark, at_threshold + below_threshold + shared_prefix)
    )
    assert collect_sorted_rows(grouped, "doc_id", "n_shingles", "component_id") == [
        (0, 30, 0),
        (1, 40, 0),
        (2, 299, 2),
        (3, 400, 3),
        (4, 89_996, 4),
        (5, 89_996, 5),
    ]


def test_large_clusters_and_shared_passages_skip_tiled_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    texts = [mutate_text(rng, original, 1) for _ in range(1000)] + [
        f"{passage} id{n} {generate_text(rng, 24)}" for n in range(1000)
    ]
    tile_assignments = []
    original_tiled = near_duplicates._tiled
    monkeypatch.setattr(
        near_duplicates,
        "_tiled",
        lambda *args: tile_assignments.append(original_tiled(*args))
        or tile_assignments[-1],
    )
    grouped = group_near_duplicates(documents(spark, texts))
    assert collect_sorted_rows(grouped, "doc_id", "component_id") == [
        (n, 0 if n < 1000 else n) for n in range(2000)
    ]
    assert all(df.isEmpty() for df in tile_assignments)


def test_signatures_estimate_similarity_without_bias():
    rng = np.random.default_rng(1)
    hasher = MinMaxHash()
    unions = rng.integers(2**64, size=(2000, 40), dtype=np.uint64)
    offsets = lengths_to_offsets(np.full(2000, 35))[:-1]
    left, right = (
        hasher.signatures(subset.ravel(), offsets)
        for subset in (unions[:, :35], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.004)
    assert estimates.var() < 1.05 * 0.75 * 0.25 / 128
    assert hasher.miss_rate(0.75) < 1e-5


def test_deduplication_preserves_retained_rows_and_columns(spark):
    text = make_numbered_words(0, 50)
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, text + " more"),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows), "kept", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_groups_match_reference_sql_on_sample_data(spark):
    input_dir = data_dir("sf0.01")
    assert_same_rows(
        near_duplicate_groups(spark, input_dir),
        run_reference_sql("near_duplicate_groups", input_dir),
    )
