import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from matchlens.llm.queries import source_mix
from tests.llm.corpora import uses_python_udf, with_conflicting_columns
from tests.support import assert_rows_close, data_dir, create_df, collect_sorted_rows

DOCS_SCHEMA = {"doc_id": "bigint", "source": "string", "text": "string"}
WEIGHTS_SCHEMA = {"source": "string", "weight": "double"}


def assert_sizes_match_targets(plan: DataFrame) -> None:
    for row in plan.filter("size > 0").collect():
        rate = row.target / row.source_size
        assert (
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
            and row.taken == row.copies * row.size
        )
    for _, target, sampled_size, max_doc_size in (
        plan.groupBy("source", "target").agg(F.sum("taken"), F.max("size")).collect()
    ):
        assert abs(sampled_size - target) <= max_doc_size / 2 + 1e-6


def test_weights_cycle_in_code_point_order_with_null_last(spark, tiny_tasks):
    sources = ["B", "a", *(f"s{n:02}" for n in range(60)), "é", "\uffee", "😀", None]
    docs = create_df(
        spark, DOCS_SCHEMA, [(0, source, "") for source in reversed(sources * 2)]
    )
    assert collect_sorted_rows(assign_cyclic_weights(docs, (1, 2, 3))) == [
        (source, 1 + i % 3) for i, source in enumerate(sources)
    ]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 840, "b": 150, "c": 10}
    docs = create_df(
        spark, DOCS_SCHEMA, [(0, source, "w " * size) for source, size in sizes.items()]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    # Source c is capped at 30. Two thirds of the remaining 970 exceeds b's cap of 450, so a supplies the rest.
    assert_rows_close(
        collect_sorted_rows(plan, "source", "target"),
        [("a", 520.0), ("b", 450.0), ("c", 30.0)],
    )


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, rng.choice("aaabcd"), "w " * rng.randint(0, 40)) for n in range(3000)],
    )
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights, fan_in=8)
    assert_sizes_match_targets(plan)
    assert plan.count() == 3000 and not uses_python_udf(plan)
    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), weights, fan_in=8)
    ) == collect_sorted_rows(plan)
    assert collect_sorted_rows(
        plan_mix(docs, weights, fan_in=8, seed=1)
    ) != collect_sorted_rows(plan)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, "a", "w " * (100 if n % 2 else 1)) for n in range(8000)],
    )
    plan = plan_mix(docs, create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), share=1.3)
    assert [
        copies for _, copies in collect_sorted_rows(plan.groupBy("size").avg("copies"))
    ] == pytest.approx([1.3, 1.3], abs=0.025)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (None, None, "w x y z"),
        (3, "blank", " "),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [*rows, (4, "unweighted", "w " * 100_000)]),
        "copies",
        "size",
        "weight",
    )
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), (None, 1.0), ("blank", 5.0), ("absent", 9.0)],
    )
    assert collect_sorted_rows(
        plan_mix(docs, weights), "doc_id", "size", "target", "copies"
    ) == [
        (1, 4, 12.0, 3),
        (2, 0, 12.0, 0),
        (3, 0, 0.0, 0),
        (4, 100_000, 0.0, 0),
        (None, 4, 12.0, 3),
    ]
    mixed = mix_sources(docs, weights, max_copies=2)
    assert mixed.columns == docs.columns
    assert (
        collect_sorted_rows(mixed, "doc_id", "copies")
        == [(1, "clash")] * 4 + [(None, "clash")] * 2
    )


def test_handles_empty_input(spark):
    docs = create_df(spark, DOCS_SCHEMA, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1, 2))).isEmpty()


def test_source_mix_meets_targets_on_sample_data(spark):
    plan = source_mix(spark, data_dir("sf0.01"))
    assert_sizes_match_targets(plan)
    total_target = (
        plan.select("source", "target").distinct().agg(F.sum("target")).first()[0]
    )
    assert total_target == pytest.approx(plan.agg(F.sum("size")).first()[0])
