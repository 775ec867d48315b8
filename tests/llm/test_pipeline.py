import random

import pytest

import corpus_pipeline
from matchlens.llm.queries import read_corpus_table
from matchlens.sources.dataset import input_path
from tests.llm.corpora import mutate_text, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus of 120 clean documents plus toxic, low-quality and duplicate ones, and return its directory."""
    rng = random.Random(1)
    tmp_path = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_text(rng, 100) for _ in range(120)]
    # "zorblat" is a placeholder for a toxic word.
    rejected_texts = [
        f"{generate_text(rng, 50)} zorblat {generate_text(rng, 50)}" for _ in range(40)
    ]
    rejected_texts += [
        generate_text(rng, 100).upper(),
        "too short",
        None,
        clean_texts[0],
        mutate_text(rng, clean_texts[119], 1),
    ]
    rows = [
        (n, text, "xx", "a" if n < 80 else "b", 0)
        for n, text in enumerate(clean_texts + rejected_texts)
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        input_path(tmp_path, "documents")
    )
    create_df(
        spark, LABELS_SCHEMA, [(n, 1, int(n >= 120)) for n in range(150)]
    ).write.parquet(input_path(tmp_path, "labels"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    result = corpus_pipeline.run(spark, folder).collect()
    ids = sorted(row.doc_id for row in result)
    # Of 12,000 words, source a contributes one third (half its documents) and b two thirds (each document twice).
    assert len(set(ids[:40])) == 40 and max(ids[:40]) < 80
    assert ids[40:] == sorted([*range(80, 120)] * 2)
    assert all(row.n_tokens == len(row.token_ids) > 100 for row in result)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", [1, 1, 2, 3, None]),
        ("quality_rules", [1, 1, None]),
        ("near_duplicates", [1, 1, 2, 3, None]),
        ("mixing", [1, 1, None]),
        ("bpe", [1, 1, 2, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, expected):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 40)
    long_text = " ".join(f"word{n}" for n in range(1000)) + " " + "y" * 5000
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, None),
        (3, ""),
        (None, long_text),
    ]
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows]
    )
    docs = with_conflicting_columns(docs, "score", "kept", "size", "id", "token_ids")
    result = STAGES[name](spark, docs, folder)
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == expected
    assert name == "bpe" or result.columns == docs.columns
    assert STAGES[name](
        spark, read_corpus_table(spark, folder, "documents").limit(0), folder
    ).isEmpty()
