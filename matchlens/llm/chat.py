"""Format conversation turns as training texts with a loss mask, and parse them back, using only Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from matchlens.functions.columns import record
from matchlens.llm.expressions import let, null_to_empty
from matchlens.operators.groups import find_oversized_groups
from matchlens.operators.joins import broadcast_if_small, look_up
from matchlens.operators.ordered import OrderedGroups


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, ``header_end``, the turns joined by ``separator``, then ``end``.

    ``reserved`` lists additional strings that a tokenizer would treat as control tokens. To prevent turn injection,
    roles and texts are escaped by doubling backslashes and inserting one after each control string's first character.
    """

    start: str = "<s>"
    header_end: str = "[MSG]"
    separator: str = "[SEP]"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} is too short, holds a backslash or could overlap a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in a role or text."""
        return (self.start, self.header_end, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self.controls:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()
TURNS_PER_PART = 2048

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations, returning ``conv_id``, ``part``, ``is_whole``, ``formatted`` and ``loss_spans``.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. Consecutive turns with the same role are merged into
    one message. Each loss span holds the zero-based ``start`` and the ``length``, in code points, of one turn whose
    role is in ``loss_roles``; spans never include template markers. To limit skew, conversations longer than
    ``turns_per_part`` are split into parts of that many turns, regardless of how the turns are numbered. ``turns`` is
    scanned several times.

    Turns are ordered by number (nulls last), then role, then text. A null role or text is treated as empty, duplicate
    rows are kept as repeated turns, rows with a null ``conv_id`` form one conversation, and extra columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turns = turns.select(
        "conv_id", isnull("turn"), "turn", null_to_empty("role"), null_to_empty("text")
    )
    grouped = _assign_parts(
        turns.toDF("conv_id", *_TURN_ORDER), turns_per_part
    ).groupBy("conv_id", "part", "is_whole")

    def escape_turn(turn: Column) -> Column:
        is_loss_role = turn.role.isin(*loss_roles)
        return record(
            role=template.escape(turn.role),
            text=template.escape(turn.text),
            is_learned=is_loss_role,
        )

    def render_chat(ordered: Column) -> Column:
        return record(
            formatted=_render_messages(ordered, template),
            loss_spans=_compute_loss_spans(ordered, template),
        )

    chat = let(
        transform(sort_array(collect_list(struct(*_TURN_ORDER))), escape_turn),
        render_chat,
    )
    return grouped.agg(chat.alias("chat")).select(
        "conv_id", "part", "is_whole", inline(array("chat"))
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted text into each turn's ``role`` and ``text``, as they were before merging and escaping."""

    def split(text: Column, marker: str) -> Column:
        return F.split(text, re.escape(marker))

    def parse_message(message: Column) -> Column:
        role = template.unescape(substring_index(message, template.header_end, 1))
        body = substring_index(
            substring_index(message, template.header_end, -1), template.end, 1
        )
        texts = split(body, template.separator)
        return transform(
            texts, lambda text: record(role=role, text=template.unescape(text))
        )

    return flatten(
        transform(array_remove(split(formatted, template.start), ""), parse_message)
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the unescaped text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: template.unescape(formatted.substr(span.start + 1, span.length)),
    )


def _assign_parts(turns: DataFrame, size: int) -> DataFrame:
    """Add ``part`` and ``is_whole`` columns. Only turns in oversized conversations need to be ranked."""
    defaults = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    oversized = find_oversized_groups(turns, ["conv_id"], size)
    if oversized is None:
        return turns.withColumns(defaults)
    oversized = broadcast_if_small(oversized)
    short, long = (
        look_up(turns, oversized, ["conv_id"], how) for how in ("anti", "semi")
    )
    return short.withColumns(defaults).unionByName(
        _split_long_conversations(long, size).withColumn("is_whole", lit(False))
    )


def _split_long_conversations(turns: DataFrame, size: int) -> DataFrame:
    """Start a new ``part`` every ``size`` turns. Duplicate turns are ranked as one row, then expanded across parts."""
    # Sort on a prefix of the text to keep the range partition boundaries small.
    turns = turns.withColumn("opening", substring("text", 1, 32))
    groups = OrderedGroups.fit(
        turns, ["conv_id"], [*_TURN_ORDER[:-1], "opening"]
    ).refine(order=["text"])
    ranked = groups.running_sums(
        turns.groupBy(*turns.columns).count(), {"end": col("count")}
    )

    start = col("end") - col("count")
    end = col("end")
    part = col("part")
    exploded = ranked.withColumn(
        "part", explode(sequence(floor(start / size), floor((end - 1) / size)))
    )
    copies = least(end, (part + 1) * size) - greatest(start, part * size)
    return exploded.select(
        "conv_id",
        "part",
        inline(array_repeat(struct(*_TURN_ORDER), copies.cast("int"))),
    )


def _render_messages(turns: Column, template: ChatTemplate) -> Column:
    """Merge each run of consecutive same-role turns into a message, and concatenate the messages."""

    def update_runs(runs: Column, turn: Column) -> Column:
        last = try_element_at(runs, lit(-1))
        extended_runs = array_append(
            F.slice(runs, 1, F.size(runs) - 1), last.withField("turns", last.turns + 1)
        )
        new_run = record(
            role=turn.role, first=coalesce(last.first + last.turns, lit(1)), turns=1
        )
        return when(last.role == turn.role, extended_runs).otherwise(
            array_append(runs, new_run)
        )

    def render_message(run: Column) -> Column:
        body = concat_ws(template.separator, F.slice(turns, run.first, run.turns).text)
        return concat(
            lit(template.start),
            run.role,
            lit(template.header_end),
            body,
            lit(template.end),
        )

    runs = aggregate(
        turns,
        array().cast("array<struct<role:string,first:int,turns:int>>"),
        update_runs,
    )
    return concat_ws("", transform(runs, render_message))


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def update_state(state: Column, turn: Column) -> Column:
        header_length = length(turn.role) + len(
            template.end + template.start + template.header_end
        )
        start = state.end + when(
            state.role == turn.role, len(template.separator)
        ).otherwise(header_length)
        extended_spans = array_append(
            state.spans, record(start=start, length=length(turn.text))
        )
        spans = when(turn.is_learned, extended_spans).otherwise(state.spans)
        return record(role=turn.role, end=start + length(turn.text), spans=spans)

    # Start at a negative offset because no end marker precedes the first message.
    initial_state = record(role=None, end=-len(template.end), spans=array())
    state_type = "struct<role:string,end:int,spans:array<struct<start:int,length:int>>>"
    return aggregate(
        turns, initial_state.cast(state_type), update_state, lambda state: state.spans
    )
