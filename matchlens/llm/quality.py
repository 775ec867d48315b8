"""Heuristic quality rules, with each document's failures stored as a bitmask.

Scanning the texts is the only expensive step, so it happens once: a metrics table stores each document's metrics and
one bit per rule. Policies, policy comparisons and ablations are bitwise operations on that small table.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    right,
    size,
    sort_array,
    split,
    transform,
    when,
)

from matchlens.functions.columns import record, explode_structs
from matchlens.llm.expressions import (
    WORD_PATTERN,
    indices,
    let,
    null_to_empty,
    split_words,
)
from matchlens.sources.folders import new_scratch_path

REPEAT_WINDOW = 5

# Each rule's failure condition, given a document's metrics. A rule's position determines its bit in every stored
# metrics table, so only append new rules and never remove one.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 15 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "few_letters": lambda m: 100 * m.n_letters < 50 * m.word_chars,
    "stuttering": lambda m: 100 * m.n_stutters > 40 * m.n_words,
    "teaser_lines": lambda m: (m.n_ellipsis_lines >= 3)
    & (100 * m.n_ellipsis_lines > 30 * m.n_lines),
    "bullet_lines": lambda m: (m.n_bullet_lines >= 3)
    & (100 * m.n_bullet_lines > 90 * m.n_lines),
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown quality rules: {', '.join(sorted(unknown))}")

    def violations(self, failed_bits: Column) -> Column:
        """Mask the failure bits to this policy's rules."""
        return failed_bits.bitwiseAND(sum(RULE_BITS[name] for name in set(self.rules)))

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        return self.violations(failed_bits) == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
PROSE_POLICY = Policy(
    2,
    (*BASE_POLICY.rules, "many_symbols", "repeated_lines", "short_words", "long_words")
    + ("shouting", "few_letters", "stuttering", "teaser_lines", "bullet_lines"),
)


def write_quality_metrics(
    docs: DataFrame,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each row's id, metrics and ``failed_bits`` to a new path (scratch by default) and return the table.

    Null text is treated as empty: all metrics are zero and only ``too_few_words`` fails. Texts are not truncated.
    Duplicate rows and rows with null ids each get an output row. Other columns are ignored.
    """
    path = path or new_scratch_path(docs.sparkSession, "ledger")
    measured = docs.select(
        id_column, compute_text_metrics(text_column).alias("measured")
    )
    metrics_df = measured.select(
        id_column, "measured.*", failure_bits(col("measured")).alias("failed_bits")
    )
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``reasons`` (the violated rules, comma-separated) to the metrics table."""
    bits = col("failed_bits")
    violated = (
        when(bits.bitwiseAND(RULE_BITS[name]) != 0, name) for name in policy.rules
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": lit(policy.version),
            "reasons": concat_ws(",", *violated),
        }
    )


def ablate_rules(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """For each policy ``rule``, count failing documents and the documents and words recovered by removing it.

    ``fails_with`` is a bitmask of the policy's other rules that fail together with this one on any document.
    """
    violations = policy.violations(col("failed_bits"))
    fails_rule = violations.bitwiseAND(col("bit")) != 0
    is_only_failure = violations == col("bit")
    rules = explode_structs(
        record(rule=name, bit=RULE_BITS[name]) for name in policy.rules
    )
    return (
        _aggregate_by_failure_mask(metrics_df)
        .select("*", rules)
        .groupBy("rule")
        .agg(
            _sum_if("docs", fails_rule).alias("failed_docs"),
            _sum_if("docs", is_only_failure).alias("regained_docs"),
            _sum_if("words", is_only_failure).alias("regained_words"),
            bit_or(
                when(fails_rule, violations.bitwiseXOR(col("bit"))).otherwise(0)
            ).alias("fails_with"),
        )
    )


def compare_policies(metrics_df: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """Count the documents and words kept by each ``policy_version``."""
    results = explode_structs(
        record(policy_version=p.version, kept=p.keeps(col("failed_bits")))
        for p in policies
    )
    kept_totals = (
        _sum_if(name, col("kept")).alias(f"kept_{name}") for name in ("docs", "words")
    )
    return (
        _aggregate_by_failure_mask(metrics_df)
        .select("*", results)
        .groupBy("policy_version")
        .agg(*kept_totals)
    )


def drop_low_quality(
    docs: DataFrame, policy: Policy = PROSE_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the rows that satisfy the policy, unchanged, in one pass without a shuffle.

    Null and empty texts fail ``too_few_words``. Duplicate rows are kept or dropped together.
    """
    return docs.filter(
        policy.keeps(let(compute_text_metrics(text_column), failure_bits))
    )


def failure_bits(measured: Column) -> Column:
    """Return the bitmask of failed rules for a struct of text metrics."""
    bits = (
        when(predicate(measured), RULE_BITS[name]).otherwise(0)
        for name, predicate in RULES.items()
    )
    return sum(bits, lit(0).cast("long"))


def compute_text_metrics(text_column: str) -> Column:
    """Return a struct of the counts the rules use. Lines are split on ``\\n``, and those without words are ignored."""
    text = null_to_empty(text_column)

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        word_chars = length(concat_ws("", words))
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_build_ngrams(words), _count_repeated_words),
            "n_lines": size(lines),
            "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_ellipsis_lines": size(
                F.filter(
                    lines, lambda line: right(line, lit(4)).rlike(r"(\.{3}|…)\s?$")
                )
            ),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
                )
            ),
        }
        return record(**{name: count.cast("long") for name, count in metrics.items()})

    parsed = record(
        words=split_words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    return let(parsed, lambda parts: build_metrics(parts.words, parts.lines))


def _build_ngrams(words: Column) -> Column:
    starts = indices(size(words) - (REPEAT_WINDOW - 1))
    return transform(
        starts,
        lambda i: concat_ws(" ", *(get(words, i + k) for k in range(REPEAT_WINDOW))),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped for texts that have none."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(ordered, i - 1).words) | (
                ngram.words == get(ordered, i + 1).words
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ordered = sort_array(
        transform(windows, lambda words, start: record(words=words, start=start))
    )
    all_unique = size(array_distinct(windows)) == size(windows)
    return when(all_unique, 0).otherwise(
        let(let(ordered, find_duplicate_starts), count_covered_words)
    )


def _aggregate_by_failure_mask(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _sum_if(name: str, condition: Column) -> Column:
    return F.sum(when(condition, col(name)).otherwise(0))
