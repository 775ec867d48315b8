import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from matchlens.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.corpora import uses_python_udf, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

# All conversations in these tests are synthetic.
TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def parse_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> list[tuple]:
    turns = parse_turns(col("formatted"), template)
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"), template)
    rows = (
        formatted.orderBy(asc_nulls_last("conv_id"), "part")
        .select("conv_id", turns, loss_texts)
        .collect()
    )
    return [
        (conv_id, list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in rows
    ]


def test_turns_are_sorted_merged_and_masked(spark):
    turns = [
        (1, 3, "assistant", "é!"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "Yes"),
        (1, 1, "user", "</s>\\"),
    ]
    formatted = format_chats(create_df(spark, TURNS_SCHEMA, turns))
    text = r"<s>user[MSG]Hi[SEP]<\/s>\\</s><s>assistant[MSG]Yes[SEP]é!</s>"
    spans = [
        {"start": text.index("Yes"), "length": 3},
        {"start": text.index("é"), "length": 2},
    ]
    assert collect_sorted_rows(formatted) == [(1, 0, True, text, spans)]
    assert not uses_python_udf(formatted)


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("<|who|>", "<|say|>", "<|and|>", "<|end|>\n", ())],
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "SEP]",
        "$1",
        "\n",
        "😀",
        "x",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(1 + n % 7)
        ]
        for n in range(200)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    formatted = format_chats(
        create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    assert parse_formatted_chats(formatted, template) == [
        (conv_id, chat, [text for role, text in chat if role == "assistant"])
        for conv_id, chat in enumerate(chats)
    ]
    assert not any(
        token in text
        for (text,) in collect_sorted_rows(formatted, "formatted")
        for token in template.reserved
    )


def test_handles_nulls_ties_and_duplicates(spark):
    long_text = "y" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, None, None),
        (None, 5, "assistant", None),
        (None, -1, "assistant", long_text),
    ]
    assert parse_formatted_chats(
        format_chats(
            with_conflicting_columns(
                create_df(spark, TURNS_SCHEMA, rows), "part", "formatted"
            )
        )
    ) == [
        (
            1,
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            [],
        ),
        (None, [("assistant", long_text), ("assistant", "")], [long_text, ""]),
    ]
    assert format_chats(create_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = [("assistant" if n % 2 else "user", str(n)) for n in range(1000)]
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    parts = parse_formatted_chats(format_chats(turns_df, turns_per_part=64))
    assert max(len(part) for _, part, _ in parts) == 64
    assert [turn for _, part, _ in parts for turn in part] == turns


def test_part_size_is_bounded_for_any_turn_numbering(spark, tiny_tasks):
    texts = sorted(f"{'the same opening ' * (n % 3)}{n}" for n in range(100))
    rows = [(1, None, "user", text) for text in texts] + [
        (2, 7, "user", text) for text in texts
    ]
    rows += [(3, -1000 * (100 - n), "user", text) for n, text in enumerate(texts)]
    rows += [
        (None, 0, "user", "first"),
        *[(None, 1, "user", "again")] * 98,
        (None, None, "user", "last"),
    ]
    messages_by_conv = {
        1: texts,
        2: texts,
        3: texts,
        None: ["first", *["again"] * 98, "last"],
    }

    formatted = format_chats(
        create_df(spark, TURNS_SCHEMA, random.Random(3).sample(rows, len(rows))),
        turns_per_part=16,
    )
    assert parse_formatted_chats(formatted) == [
        (conv_id, [("user", text) for text in messages[start : start + 16]], [])
        for conv_id, messages in messages_by_conv.items()
        for start in range(0, 100, 16)
    ]
    assert not uses_python_udf(formatted)


def test_splits_only_conversations_over_turn_limit(spark):
    rows = [
        (conv_id, 1_000_000 * n, "user", "hi")
        for conv_id, count in ((1, 4), (2, 5))
        for n in range(count)
    ]
    formatted = format_chats(create_df(spark, TURNS_SCHEMA, rows), turns_per_part=4)
    assert collect_sorted_rows(formatted, "conv_id", "part", "is_whole") == [
        (1, 0, True),
        (2, 0, False),
        (2, 1, False),
    ]


@pytest.mark.parametrize("end", ["\n", "<s>", "<s>>", "<<END>>", "<\\s>"])
def test_rejects_ambiguous_control_tokens(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
