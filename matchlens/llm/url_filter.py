"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains (``net.example.`` is a prefix of
``net.example.blog.``), and the keys with a given prefix form an interval. Two such intervals are nested or
disjoint, so a sweep over rules and URLs in key order needs only a stack of the open intervals.

The first sweep finds the rule hosts matching each URL, and the second finds the longest matching path for each host.
Neither side is broadcast or collected into lists, so both URLs and rules can be arbitrarily skewed by host.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    explode_outer,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from matchlens.functions.columns import record
from matchlens.llm.expressions import null_to_empty, replicate_rows
from matchlens.llm.ranges import get_range_index, compute_split_points
from matchlens.sources.folders import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Change in stack depth for each type of sweep event.
_PUSH, _PROBE, _POP = 1, 0, -1


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short, hand-written list of ``(host, path, verdict)`` tuples."""
    rows = array(
        *(
            record(host=host, path=path, verdict=verdict)
            for host, path, verdict in rules
        )
    )
    return spark.range(1).select(
        inline(rows.cast("array<struct<host:string,path:string,verdict:string>>"))
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, winning ``rule`` and ``verdict`` for each row of ``pages_df``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule wins; ties go to the longer host, and then to ``block``.
    Unmatched URLs get a null rule and the ``default`` verdict.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path from there to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows and null ids are processed
    normally, and extra columns are ignored. A rule with a null path covers its whole host; one with a null host or
    verdict is skipped.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW!r} or {BLOCK!r}, not {default!r}"
        )
    url = null_to_empty(url_column)
    urls_df = pages_df.select(
        col(id_column).alias("id"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules_df = rules_df.dropna(subset=["host", "verdict"])
    rules_df = rules_df.select(
        _ascii_lower(col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )

    # Duplicate rows cannot be split across range partitions, so collapse them for the sweep and restore them after.
    urls_df = urls_df.groupBy(*urls_df.columns).count()
    matches_df = _match_longest_path_prefix(
        materialise(_match_host_rules(urls_df, rules_df)), rules_df
    )
    best_match_df = matches_df.groupBy(*urls_df.columns).agg(
        F.max("rule").alias("rule")
    )
    return replicate_rows(best_match_df, "count").select(
        col("id").alias(id_column),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", lit(default)).alias("verdict"),
    )


def _match_host_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the keys of the rule hosts matching each URL, parent domains first."""
    max_labels = rules_df.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    key = _reversed_host_key("host").alias("key")
    events_df = _sweep_prefix_intervals(
        urls_df.select("*", key), rules_df.select(key).distinct()
    )
    stack_entries = [
        last(
            when((col("step") == _PUSH) & (col("height") == height), col("key")), True
        ).over(_cumulative_window())
        for height in range(1, max_labels + 1)
    ]
    with_stack_df = events_df.withColumn(
        "stack", F.slice(array(*stack_entries), 1, col("height")).cast("array<string>")
    )
    return with_stack_df.filter(col("step") == _PROBE).select(*urls_df.columns, "stack")


def _match_longest_path_prefix(
    host_matches_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return one row per URL and host on its stack, with that host's longest matching ``rule``, if any."""
    probes_df = host_matches_df.withColumn("key", explode_outer("stack")).drop("stack")
    name = concat("host", "path")
    intervals_df = rules_df.select(
        concat_ws("/", _reversed_host_key("host"), "path").alias("key"),
        record(
            length=length(name),
            host_length=length("host"),
            verdict=col("verdict"),
            name=name,
        ).alias("rule"),
    )
    events_df = _sweep_prefix_intervals(
        probes_df.withColumn("key", concat_ws("/", null_to_empty("key"), "path")),
        intervals_df.groupBy("key").agg(F.max("rule").alias("rule")),
    )
    # The top of the stack is the rule most recently pushed at the current height.
    top_rule = last(when(col("step") == _PUSH, col("rule")), True).over(
        _cumulative_window("height")
    )
    return events_df.withColumn("rule", top_rule).filter(col("step") == _PROBE)


def _sweep_prefix_intervals(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return sweep events for the probes and prefix interval endpoints, with the stack ``height`` at each event.

    Keys are range-partitioned, and each interval is replicated to every range it overlaps. A probe's position is
    salted with a hash of its id, which keeps it inside its intervals and lets a hot key span multiple ranges.
    """
    # Hex encoding preserves byte order, and every hex digit sorts before "G".
    start = F.hex("key")
    position = concat(start, F.hex(xxhash64("id")))
    end = concat(start, lit("G"))
    splits = compute_split_points(
        probes_df.select(position).union(prefixes_df.select(start))
    )

    key = col("key").cast("binary")
    upper_bound = concat(key, lit(b"\xff"))
    endpoints_df = (
        prefixes_df.withColumn(
            "range",
            explode(
                sequence(get_range_index(start, splits), get_range_index(end, splits))
            ),
        )
        .withColumn("step", explode(lit([_PUSH, _POP])))
        .withColumn("key", when(col("step") == _PUSH, key).otherwise(upper_bound))
    )
    probe_events_df = probes_df.withColumns(
        {"range": get_range_index(position, splits), "step": lit(_PROBE), "key": key}
    )
    events_df = probe_events_df.unionByName(endpoints_df, allowMissingColumns=True)
    return events_df.withColumn(
        "height", F.sum("step").over(_cumulative_window()).cast("int")
    )


def _cumulative_window(*partition_columns: str) -> WindowSpec:
    window = Window.partitionBy("range", *partition_columns).orderBy(
        "key", desc("step")
    )
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _reversed_host_key(host_column: str) -> Column:
    return concat(array_join(reverse(split(host_column, r"\.")), "."), lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
