import random

import pytest
from pyspark.sql.functions import avg, col

from matchlens.llm.quality import (
    BASE_POLICY,
    PROSE_POLICY,
    RULE_BITS,
    Policy,
    ablate_rules,
    apply_policy,
    compare_policies,
    drop_low_quality,
    write_quality_metrics,
)
from matchlens.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)

CLEAN_TEXT = generate_text(random.Random(0), 60)
CLEAN_WORDS = CLEAN_TEXT.split()


def test_metrics_match_reference_sql_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(rng.choices("ab\n", k=rng.randint(0, 40))) for _ in range(200)
    ]
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *repetitive_texts, "a a a a a", "a a a a a a"]
    )
    expected = run_reference_sql("base_quality_counts", documents=docs).drop_columns(
        "base_failed"
    )
    metrics = write_quality_metrics(
        with_conflicting_columns(docs, "measured", "n_words")
    )
    assert_same_rows(metrics.select(expected.column_names), expected)


def test_detects_repeated_passage_at_end_of_long_text(spark):
    text = " ".join(f"w{number}" for number in [*range(200_000), *range(7)])
    assert collect_sorted_rows(
        write_quality_metrics(documents(spark, [text])), "n_words", "n_repeat_words"
    ) == [(200_007, 14)]


def test_each_rule_rejects_only_its_target_text(spark):
    texts_by_reason = {
        "": CLEAN_TEXT,
        "too_few_words": " ".join(CLEAN_WORDS[:9]),
        "repeated_passages": " ".join(CLEAN_WORDS + CLEAN_WORDS[:7]),
        "many_symbols": "# ".join(CLEAN_WORDS),
        "repeated_lines": "\n".join(
            f"{word}{number}\nmenu\nhome" for number, word in enumerate(CLEAN_WORDS)
        ),
        "short_words": " ".join("abcdefghijklmnop"),
        "long_words": " ".join(word * 8 for word in CLEAN_WORDS),
        "shouting": CLEAN_TEXT.upper(),
        "few_letters": " ".join(str(1000 + number) for number in range(30)),
        "stuttering": " ".join(f"{word} {word}" for word in dict.fromkeys(CLEAN_WORDS)),
        "teaser_lines": "\n".join(
            " ".join(CLEAN_WORDS[start : start + 6]) + "..."
            for start in range(0, 60, 6)
        ),
        "bullet_lines": "\n".join(
            "- " + " ".join(CLEAN_WORDS[start : start + 6]) for start in range(0, 60, 6)
        ),
    }
    assert texts_by_reason.keys() - {""} == RULE_BITS.keys()
    actual = collect_sorted_rows(
        apply_policy(write_quality_metrics(documents(spark, texts_by_reason.values()))),
        "doc_id",
        "reasons",
        "kept",
    )
    assert actual == [
        (doc_id, reason, not reason) for doc_id, reason in enumerate(texts_by_reason)
    ]


def test_policy_comparison_and_ablation_need_only_stored_metrics(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT.upper(),
        CLEAN_TEXT.upper(),
        "TOO SHORT",
        "too short too",
    ]
    write_quality_metrics(documents(spark, texts), str(tmp_path / "ledger"))
    metrics = spark.read.parquet(str(tmp_path / "ledger"))
    assert collect_sorted_rows(
        compare_policies(metrics, [BASE_POLICY, PROSE_POLICY])
    ) == [(1, 3, 180), (2, 1, 60)]
    assert collect_sorted_rows(
        ablate_rules(metrics, Policy(3, ("shouting", "too_few_words", "stuttering")))
    ) == [
        ("shouting", 3, 2, 120, RULE_BITS["too_few_words"]),
        ("stuttering", 0, 0, 0, 0),
        ("too_few_words", 2, 1, 3, RULE_BITS["shouting"]),
    ]


def test_filter_preserves_retained_rows_and_columns_without_shuffle(spark):
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (2, None),
        (3, ""),
        (4, CLEAN_TEXT.upper()),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows), "kept", "failed_bits"
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "kept") == [
        (1, "clash"),
        (1, "clash"),
        (None, "clash"),
    ]
    assert "Exchange" not in get_executed_plan(filtered) and not uses_python_udf(
        filtered
    )


def test_handles_empty_input(spark):
    metrics = write_quality_metrics(documents(spark, []))
    assert metrics.isEmpty() and ablate_rules(metrics).isEmpty()


def test_rejects_policy_with_unknown_rule():
    with pytest.raises(ValueError, match="rudeness"):
        Policy(9, ("rudeness",))


def test_verdicts_match_reference_sql_and_labels_on_sample_data(spark):
    input_dir = data_dir("sf0.01")
    verdicts = quality_verdicts(spark, input_dir)
    expected = run_reference_sql("base_quality_counts", input_dir)
    assert_same_rows(verdicts.select(expected.column_names), expected)
    assert verdicts.filter("base_failed AND kept").isEmpty()
    labelled = verdicts.filter("NOT base_failed").join(
        read_corpus_table(spark, input_dir, "labels"), "doc_id"
    )
    assert (
        labelled.agg(avg((col("kept") == (col("quality") == 1)).cast("int"))).first()[0]
        > 0.98
    )
