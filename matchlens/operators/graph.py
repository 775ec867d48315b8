"""Graph operators over memberships: rows that assign a ``member`` to a group, such as a team or a device.

All members of a group are connected, but the operators work directly on the membership rows, so
their cost is linear rather than quadratic in the size of a large group.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    sort_array,
    struct,
    when,
)

from matchlens.functions.columns import is_true, record, explode_structs
from matchlens.operators.groups import find_oversized_groups
from matchlens.operators.joins import look_up
from matchlens.sources.folders import IterationCheckpoint, materialise


def connected_components(
    memberships: DataFrame, keys: Sequence[str], edges_per_chunk: int = 500_000
) -> DataFrame:
    """Return each ``member`` with its ``component`` (the smallest connected member), omitting the component roots."""
    leaders = memberships.groupBy(*keys).agg(F.min("member").alias("leader"))
    return linked_components(
        look_up(memberships, leaders, keys).select("member", "leader"), edges_per_chunk
    )


def linked_components(
    edge_list: DataFrame, edges_per_chunk: int = 500_000
) -> DataFrame:
    """Compute ``connected_components`` from a two-column edge list.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which converge in few iterations even on long chains. Between iterations each task also
    applies path compression to its local edges, about ``edges_per_chunk`` at a time.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_compress_paths, _rebatch(batches, edges_per_chunk))

    checkpoint = IterationCheckpoint(edge_list.sparkSession)
    edges = checkpoint.advance(
        edge_list.select(greatest(*edge_list.columns), least(*edge_list.columns)).toDF(
            "node", "parent"
        )
    )
    # Full chunks let each task compress more paths, which reduces the number of iterations.
    num_partitions = edges.count() // edges_per_chunk + 1
    while True:
        edges = edges.filter("node != parent").distinct().coalesce(num_partitions)
        edges = checkpoint.advance(edges.mapInArrow(compress_partition, edges.schema))
        if _has_converged(edges):
            return edges.toDF("member", "component")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return look_up(edges, min_parents, ["parent"], "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return look_up(edges, min_parents, ["node"]).select(
        child.alias("node"), col("least").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    roles = explode_structs(
        [
            record(name=col("node"), is_child=True),
            record(name=col("parent"), is_child=False),
        ]
    )
    is_unresolved = bool_or("is_child") & (count("*") > 1)
    return (
        edges.select(roles)
        .groupBy("name")
        .agg(is_unresolved.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _compress_paths(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return equivalent edges that link each node directly to the smallest node in its component."""
    endpoints = pa.concat_arrays(edges.columns)
    node_ids = pc.unique(endpoints).sort()
    left, right = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
    roots = np.arange(len(node_ids))
    union_pairs(roots, left, right)
    children = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(children), node_ids.take(roots[children])], schema=edges.schema
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place in ``roots``, which maps each index to the smallest index in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def count_partners(
    memberships: DataFrame, keys: Sequence[str], size_threshold: int = 256
) -> DataFrame:
    """Return each ``member`` with ``partners``, the exact number of other members it shares a group with, if any.

    The memberships must be distinct and cheap to read. Pairs are enumerated only in groups of at most
    ``size_threshold`` members. Above that, members with the same set of large groups are counted as one cohort.
    """
    large_groups = find_oversized_groups(memberships, keys, size_threshold)
    if large_groups is None:
        return _count_small_group_partners(
            memberships.withColumn("crowds", array()), keys
        )

    large_by_member = look_up(memberships, large_groups, keys, "semi").groupBy("member")
    member_cohorts = materialise(
        large_by_member.agg(sort_array(collect_list(struct(*keys))).alias("crowds"))
    )
    small_memberships = look_up(
        look_up(memberships, large_groups, keys, "anti"),
        member_cohorts,
        ["member"],
        "left",
    )
    counts = _count_small_group_partners(small_memberships, keys).unionByName(
        _count_large_group_partners(member_cohorts)
    )
    return counts.groupBy("member").agg(F.sum("partners").alias("partners"))


def _count_small_group_partners(
    memberships: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count partners in small groups, excluding pairs that also share a large group."""
    shares_large_group = is_true(arrays_overlap("crowds", "other.crowds"))
    return (
        memberships.groupBy(*keys)
        .agg(collect_list(struct("member", "crowds")).alias("roster"))
        .select("roster", inline("roster"))
        .select("member", "crowds", explode("roster").alias("other"))
        .filter((col("member") != col("other.member")) & ~shares_large_group)
        .groupBy("member")
        .agg(count_distinct("other.member").alias("partners"))
    )


def _count_large_group_partners(member_cohorts: DataFrame) -> DataFrame:
    """Count partners in large groups. Each pair of cohorts is counted once, in the first group they share."""
    cohorts = (
        member_cohorts.groupBy("crowds").count().withColumn("crowd", explode("crowds"))
    )
    partner_counts = (
        cohorts.drop("count")
        .join(cohorts.withColumnRenamed("crowds", "their_crowds"), "crowd")
        .filter(col("crowd") == array_min(array_intersect("crowds", "their_crowds")))
        .groupBy("crowds")
        .agg((F.sum("count") - 1).alias("partners"))
    )
    return look_up(member_cohorts, partner_counts, ["crowds"]).select(
        "member", "partners"
    )
