import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from matchlens.llm.batches import count_shingles, splitmix64_finalise
from matchlens.llm.simhash import (
    fingerprint,
    group_fingerprints,
    hamming_distance,
    likeness,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

FINGERPRINTS_SCHEMA = {"doc_id": "bigint", "fingerprint": "string"}


def voted_bit_by_bit(text: str | None) -> str:
    words = (text or "").encode().lower().split()
    term_counts = (
        Counter(map(b" ".join, pairwise(words))) if len(words) > 1 else Counter(words)
    )
    hashes = count_shingles(
        pa.array([term.decode() for term in term_counts], pa.string()), 2
    )[0]
    bit_weights = np.zeros(128, int)
    for term_hash, mixed_hash, count in zip(
        hashes, splitmix64_finalise(hashes), term_counts.values(), strict=True
    ):
        bits = np.unpackbits(np.array([term_hash, mixed_hash], "<u8").view(np.uint8))
        bit_weights += np.where(bits, count.bit_length(), -count.bit_length())
    return np.packbits(bit_weights > 0).tobytes().hex()


def test_fingerprints_match_reference_weighted_simhash(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n) for n in (2, 3, 50, 20_000)),
        "a b " * 9 + "c",
        *EDGE_CASE_TEXTS,
    ]
    fingerprints_df = documents(spark, texts).select("doc_id", fingerprint("text"))
    assert collect_sorted_rows(fingerprints_df) == list(
        enumerate(map(voted_bit_by_bit, texts))
    )
    assert voted_bit_by_bit(None) == "0" * 32


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(2)
    originals = [generate_text(rng, 400) for _ in range(30)]
    rows = [
        (n_edits, text, mutate_text(rng, text, n_edits))
        for text in originals
        for n_edits in (0, 4, 100, 400)
    ]
    pairs = create_df(
        spark, {"changes": "int", "one": "string", "other": "string"}, rows
    )
    pairs = pairs.withColumns({name: fingerprint(name) for name in ("one", "other")})
    means = (
        pairs.withColumn("likeness", likeness("one", "other"))
        .groupBy("changes")
        .avg("likeness")
    )
    assert [mean for _, mean in collect_sorted_rows(means)] == pytest.approx(
        [1, 0.94, 0.69, 0.5], abs=0.03
    )


def test_hamming_distance_counts_differing_bits(spark):
    pairs = create_df(
        spark,
        {"a": "string", "b": "string"},
        [("f" * 32, "0" * 32), ("8" + "0" * 30 + "3", "0" * 32)],
    )
    assert collect_sorted_rows(pairs.select(hamming_distance("a", "b"))) == [
        (3,),
        (128,),
    ]


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 512), (3, 512), (6, 7)])
def test_groups_match_brute_force(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(128) for _ in range(10)]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 7)))
        )
    adjacency = [
        [
            doc_id
            for doc_id, right in enumerate(fingerprints)
            if (left ^ right).bit_count() <= radius
        ]
        for left in fingerprints
    ]
    component_ids = list(range(len(fingerprints)))
    while component_ids != (
        updated_ids := [
            min(component_ids[doc_id] for doc_id in neighbours)
            for neighbours in adjacency
        ]
    ):
        component_ids = updated_ids

    fingerprints_df = create_df(
        spark,
        FINGERPRINTS_SCHEMA,
        [(doc_id, f"{bits:032x}") for doc_id, bits in enumerate(fingerprints)],
    )
    actual = collect_sorted_rows(
        group_fingerprints(fingerprints_df, radius, tile_size=tile_size),
        "doc_id",
        "class_id",
        "n_links",
    )
    assert actual == [
        (doc_id, component_ids[doc_id], len(adjacency[doc_id]) - 1)
        for doc_id in range(len(fingerprints))
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    fingerprints_df = create_df(
        spark,
        FINGERPRINTS_SCHEMA,
        [(1, None), (2, None), (3, "a" * 32), (3, "a" * 32), (None, "a" * 31 + "b")],
    )
    grouped = group_fingerprints(
        with_conflicting_columns(fingerprints_df, "class_id", "id", "copies")
    )
    expected = [(1, 1, 0), (2, 2, 0), *[(3, 3, 1)] * 2, (None, None, 0)]
    assert collect_sorted_rows(grouped, "doc_id", "class_id", "n_links") == expected
    assert group_fingerprints(create_df(spark, FINGERPRINTS_SCHEMA, [])).isEmpty()
