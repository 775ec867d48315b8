import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlens.llm import bpe
from matchlens.llm.batches import list_array, lengths_to_offsets
from matchlens.llm.lexicon import Lexicon
from matchlens.llm.queries import (
    TOKENIZER,
    default_vocabulary,
    read_corpus_table,
    token_digests,
)
from matchlens.llm.vocabulary import BpeMerger, Vocabulary, PreTokenizer
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, collect_sorted_rows

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "S",
    " ",
    "  ",
    "\n",
    "\u3000",
    "\x85",
    "\x1c",
    "é",
    "7",
    "²",
    "!",
    "😀",
    "ab" * 30,
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return default_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(bpe.get_tokenizer_path(TOKENIZER))


@pytest.mark.parametrize("lexicon_size", [0, 200, 100_000])
def test_token_ids_match_reference_for_any_lexicon_size(
    spark, vocabulary, library, lexicon_size
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300_000),
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 9)))
            for _ in range(3000)
        ),
    ]
    docs = documents(spark, texts)
    encoded = bpe.encode(
        docs, vocabulary, bpe.compile_lexicon(docs, vocabulary, size=lexicon_size)
    )
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert collect_sorted_rows(
        bpe.decode(encoded, vocabulary), "doc_id", "token_ids", "decoded"
    ) == [
        (doc_id, expected[doc_id].ids, text or "") for doc_id, text in enumerate(texts)
    ]


def test_split_and_merge_match_reference_on_arbitrary_unicode(vocabulary, library):
    pre_tokenizer = PreTokenizer(vocabulary)
    merger = BpeMerger(vocabulary)

    @given(st.text())
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_reference(text):
        ids, _ = merger.merge(pre_tokenizer.split(pa.array([text]))[0])
        assert (
            ids.tolist() == library.encode(text, add_special_tokens=False).ids
            or "<|endoftext|>" in text
        )

    assert_matches_reference()


def test_decode_matches_reference_on_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(100, 260), 50256, 60_000], k=rng.randint(0, 12))
        for _ in range(500)
    ]
    tokens_df = create_df(
        spark,
        {"n": "int", "token_ids": "array<int>"},
        list(enumerate([*sequences, None, [None, -3, 64]])),
    )
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert collect_sorted_rows(
        bpe.decode(tokens_df, vocabulary), "n", "decoded"
    ) == list(enumerate(expected))


@given(
    st.dictionaries(st.binary(max_size=4), st.lists(st.integers(0, 3), max_size=4)),
    st.lists(st.binary(max_size=4)),
)
@settings(deadline=None, database=None)
def test_lexicon_lookup_matches_dict_lookup(entries, extra_words):
    query_words = [*entries, *extra_words, *(word[:-1] for word in entries)]
    is_known, ids, counts = Lexicon.compile(sorted(entries.items())).look_up(
        pa.array(query_words, pa.binary())
    )
    assert is_known.tolist() == [word in entries for word in query_words]
    assert list_array(ids, lengths_to_offsets(counts)).to_pylist() == [
        entries[word] for word in query_words if word in entries
    ]


def test_lexicon_shares_suffixes_and_round_trips_through_file(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "words").write_bytes(
        Lexicon.compile(sorted(entries.items())).to_bytes()
    )
    lexicon = Lexicon.memory_map(str(tmp_path / "words"))
    # Expected states: initial, one after each letter of "?alk", one each after "e", "i" and "in", pre-final and final.
    assert lexicon.n_states == 10
    assert lexicon.look_up(pa.array([b"talking", b"talki", b"balk"]))[1].tolist() == [
        2,
        9,
        3,
    ]


def test_count_words_aggregates_across_documents(spark, vocabulary):
    counts = bpe.count_words(
        documents(spark, ["a b b", None, "a's b"]).repartition(3), vocabulary
    )
    assert collect_sorted_rows(counts) == [(b" b", 3), (b"'s", 1), (b"a", 2)]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, vocabulary):
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [(1, "a"), (1, "a"), (None, None)]),
        "token_ids",
        "word",
        "count",
    )
    assert collect_sorted_rows(
        bpe.encode(docs, vocabulary), "doc_id", "token_ids", "word"
    ) == [
        *[(1, [64], "clash")] * 2,
        (None, [], "clash"),
    ]
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(bpe.get_tokenizer_path("word_bpe_49k.json"))


def test_token_digests_match_reference_on_sample_data(spark, library):
    def compute_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(token_digests(spark, data_dir("sf0.001"))) == [
        compute_expected_row(*row) for row in rows
    ]
