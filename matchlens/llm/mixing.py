"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

A source with a sampling rate of 1.4 contributes every document once, and a second time with probability 0.4.
Independent Bernoulli sampling would miss the target word count. Instead, documents are rounded in pairs: mass (expected
word count) moves from one to the other, in a random direction that preserves both expectations, until one is fully
selected or rejected. The other, the survivor, is paired with the next document. Blocks of documents are sampled in
parallel, and their survivors advance to the next level of a tree reduction. Total mass is conserved, so only each
source's final survivor has to be rounded.
"""

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from matchlens.functions.columns import record
from matchlens.llm.expressions import let, split_words
from matchlens.operators.joins import look_up
from matchlens.operators.ordered import OrderedGroups
from matchlens.sources.folders import materialise


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = materialise(
        docs.select("source", isnull("source").alias("is_unnamed")).distinct()
    )
    ranked = OrderedGroups.fit(sources, [], ["is_unnamed", "source"]).running_sums(
        sources, {"rank": lit(1)}
    )
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per document, with
    sizes in words. A budget of ``share`` times the total word count is allocated in proportion to the ``weight`` of
    each ``source`` in ``weights``. Each source is capped at ``max_copies`` times its size, and the excess is
    redistributed to the others by weight. Each source's sampled word count is within half a document of its target.
    The sample depends on the seed but not on the partitioning.

    A null source or id is treated as a regular key. Sources without a positive weight contribute nothing, nor do null,
    empty or blank texts. Rows with the same id and source count as one document, with their sizes summed. Extra
    columns are ignored.
    """
    if fan_in < 2 or max_copies < 1 or share < 0:
        raise ValueError(
            "fan_in must be at least 2, max_copies at least 1, and share at least 0"
        )
    doc_sizes = docs.select("source", "doc_id", size(split_words("text")).alias("size"))
    doc_sizes = materialise(
        doc_sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_docs")
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = look_up(sources, weights, ["source"], "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = _allocate_targets(materialise(sources), share, max_copies)

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    key = xxhash64("doc_id", "source", lit(seed))
    unit = record(
        key=key,
        doc_id=col("doc_id"),
        size=col("size"),
        mass=col("size") * (rate - floor(rate)),
    )
    leaf_block = pmod(key, ceil(col("source_docs") / fan_in))
    units = look_up(doc_sizes, sources, ["source"]).select(
        "source", leaf_block.alias("block"), unit.alias("unit")
    )
    max_leaf_blocks = math.ceil(
        (sources.agg(F.max("source_docs")).first()[0] or 1) / fan_in
    )
    rounded = _run_pivotal_sampling(units, max_leaf_blocks, fan_in).select(
        "source", "unit.*"
    )

    copies = when(
        col("size") > 0, floor(rate) + (2 * col("mass") >= col("size")).cast("long")
    ).otherwise(0)
    sampled_words = (copies * col("size")).alias("taken")
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.cast("int").alias("copies"),
    )
    return look_up(rounded, sources, ["source"]).select(*columns)


def mix_sources(docs: DataFrame, weights: DataFrame, **options: object) -> DataFrame:
    """Build the mix by repeating each row, unchanged, as many times as ``plan_mix`` specifies."""
    copies_col = f"copies_{uuid.uuid4().hex}"
    plan = plan_mix(docs, weights, **options).filter("copies > 0")
    joined = look_up(
        docs,
        plan.select("doc_id", "source", col("copies").alias(copies_col)),
        ["doc_id", "source"],
    )
    return joined.withColumn(
        copies_col, explode(array_repeat(lit(True), col(copies_col)))
    ).drop(copies_col)


def _allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    capacity = max_copies * col("source_size")
    level = 0.0
    prev_n_capped = None
    while True:
        is_capped = col("weight") * level > capacity
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * level, capacity.cast("double"))
            )
        level = max(level, (share * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _run_pivotal_sampling(units: DataFrame, n_blocks: int, fan_in: int) -> DataFrame:
    """Return each ``unit`` with its final mass, which is zero or its full size for all but one unit per source."""
    settled_dfs = []
    while True:
        sample = let(
            sort_array(collect_list("unit")),
            lambda block: _sample_block(block, level=len(settled_dfs)),
        )
        sampled_blocks = materialise(
            units.groupBy("source", "block").agg(sample.alias("duels"))
        )
        settled_dfs.append(
            sampled_blocks.select("source", explode("duels.settled").alias("unit"))
        )
        parent_block = floor(col("block") / fan_in)
        units = sampled_blocks.select(
            "source", parent_block.alias("block"), col("duels.survivor").alias("unit")
        )
        if n_blocks == 1:
            return reduce(DataFrame.union, settled_dfs, units.drop("block"))
        n_blocks = math.ceil(n_blocks / fan_in)


def _sample_block(units: Column, level: int) -> Column:
    """Run pivotal sampling on one block, returning the undecided ``survivor`` and the rounded ``settled`` units."""

    def round_pair(state: Column, candidate: Column) -> Column:
        pivot = state.survivor
        total_mass = pivot.mass + candidate.mass

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            def settle_unit(
                unit: Column, final_mass: Column, survivor: Column
            ) -> Column:
                settled = array_append(
                    state.settled, unit.withField("mass", final_mass.cast("double"))
                )
                return record(
                    survivor=survivor.withField("mass", total_mass - final_mass),
                    settled=settled,
                )

            selected = settle_unit(receiver, receiver.size, donor)
            rejected = settle_unit(donor, lit(0), receiver)
            return when(total_mass >= receiver.size, selected).otherwise(rejected)

        max_gain = least(pivot.size - pivot.mass, candidate.mass)
        max_loss = least(candidate.size - candidate.mass, pivot.mass)
        uniform_draw = (
            shiftrightunsigned(xxhash64(candidate.key, lit(level)), 11) / 2**53
        )
        pivot_receives = uniform_draw * (max_gain + max_loss) < max_loss
        return when(pivot_receives, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = record(survivor=units[0], settled=F.slice(units, 1, 0))
    return aggregate(F.slice(units, 2, size(units)), initial_state, round_pair)
