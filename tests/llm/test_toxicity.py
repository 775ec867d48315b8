import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from matchlens.llm import recurrent
from matchlens.llm.queries import read_corpus_table, toxicity_scores
from matchlens.llm.toxicity import (
    sample_labelled_texts,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from matchlens.llm.window_model import WindowModel
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, collect_sorted_rows

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
# Nonsense words used as placeholders for toxic words in these tests.
TOXIC_WORDS = ("zorblat", "quibnax", "vexwit")


def insert_toxic_word(rng: random.Random, text: str, position: int) -> str:
    words = text.split()
    return " ".join([*words[:position], rng.choice(TOXIC_WORDS), *words[position:]])


@pytest.fixture(scope="module")
def model(spark) -> WindowModel:
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, 120)
            if n % 4
            else insert_toxic_word(rng, generate_text(rng, 120), rng.randrange(120))
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (400, 0),
        (999, 1),
        (None, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, [*texts, None]), "toxic", "draw"),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: 3 * array.astype(float)
        for name, array in recurrent.init_weights(rng, 4, 3).items()
    }
    inputs = rng.normal(size=(5, 2, 4))
    word_mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, word_mask), d_logits
    )
    for array, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6):
                array[index] += delta
                losses.append(
                    recurrent.forward(weights, inputs, word_mask).logits @ d_logits
                )
            array[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_toxic_word_at_every_position(model):
    rng = random.Random(2)
    clean_text = generate_text(rng, 100)
    scores = model.score(
        pa.array(
            [
                clean_text,
                *(
                    insert_toxic_word(rng, clean_text, position)
                    for position in range(101)
                ),
            ]
        )
    ).to_pylist()
    assert scores[0] < 0.3 <= min(scores[1:])


def test_partial_match_with_toxic_word_is_not_flagged(model):
    assert (
        max(
            model.score(
                pa.array(["ba co zoranger de", "ba oblation co", "quintuple"])
            ).to_pylist()
        )
        < 0.3
    )


def test_scores_long_texts_without_truncation(spark, model):
    clean_text = generate_text(random.Random(3), 300_000)
    scored = score_toxicity(
        documents(spark, [clean_text, f"{clean_text} ZORBLAT!"]), model
    )
    assert collect_sorted_rows(scored, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_handles_edge_case_rows(spark, model):
    scores = collect_sorted_rows(
        score_toxicity(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score"), model
        ),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores[:3]] == [0, 0, 0]
    assert all(0 <= score < 0.3 for _, score in scores)

    docs = with_conflicting_columns(
        create_df(
            spark,
            DOCS_SCHEMA,
            [(1, "ba co"), (1, "ba co"), (2, "ba vexwit"), (None, None)],
        ),
        "score",
    )
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id", "score") == [
        (1, "clash"),
        (1, "clash"),
        (None, "clash"),
    ]


def test_predicts_non_toxic_without_training_data(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_sorted_rows(
            score_toxicity(documents(spark, TOXIC_WORDS), untrained_model), "predicted"
        )
        == [(0,)] * 3
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_sampling_respects_per_label_row_and_byte_limits(spark):
    docs = documents(spark, [f"text {n:05}" for n in range(100)])
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n < 5)) for n in range(100)])
    assert collect_sorted_rows(
        sample_labelled_texts(docs, labels, rows_per_label=20).groupBy("toxic").count()
    ) == [(0, 20), (1, 5)]
    byte_limited_sample = sample_labelled_texts(
        docs.union(docs), labels, bytes_per_label=35
    )
    assert collect_sorted_rows(byte_limited_sample.groupBy("toxic").count()) == [
        (0, 3),
        (1, 3),
    ]


def test_precision_and_recall_on_held_out_sample_data(spark):
    input_dir = data_dir("sf0.1")
    scored = (
        toxicity_scores(spark, input_dir)
        .join(read_corpus_table(spark, input_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    held_out = [row for row in scored if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives / sum(row.toxic for row in held_out) > 0.85
    assert true_positives / sum(row.predicted for row in held_out) > 0.85
