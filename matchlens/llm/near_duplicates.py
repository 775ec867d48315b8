"""Near-duplicate clustering: LSH on min-max hash bands finds candidates, and exact Jaccard similarity verifies them.

Connected components only need a spanning forest of the similarity graph, so no step lists all pairs in a bucket:

1. Deduplicate documents with identical shingle sets.
2. Compare each bucket member with the bucket's leader. This connects a group of near duplicates of any size in
   linear time.
3. A bucket that still spans several groups may contain a missed edge. Such an edge depends only on shingles that
   occur in more than one group, so counting those prunes documents that merely share a passage.
4. Compare the remaining candidates across groups, in bounded-size tiles that emit only edges that merge groups.

Steps 3 and 4 are exact, so two similar documents that share any band end up in the same group.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from matchlens.functions.columns import record
from matchlens.llm.batches import lengths_to_offsets
from matchlens.llm.expressions import indices
from matchlens.llm.minhash import MinMaxHash
from matchlens.operators.graph import linked_components
from matchlens.operators.joins import broadcast_if_small, look_up
from matchlens.session import eager_shuffle_cleanup
from matchlens.sources.folders import materialise

DEFAULT_HASHER = MinMaxHash()

# Approximate number of shingles per tile side. Each document counts as at least _MIN_LOAD shingles.
_TILE_SHINGLES = 256_000
_MIN_LOAD = 1000


def group_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = 75,
    hasher: MinMaxHash = DEFAULT_HASHER,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = _TILE_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold_pct`` percent.
    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Use
    ``hasher.miss_rate`` to check whether the bands suit a different threshold.

    Rows with a null id or no shingles (null, empty or blank text) are never linked and are always kept. Texts are
    not truncated. Rows with a duplicate id each get a result, and one of their texts represents the id in
    comparisons. Other columns are ignored.
    """
    docs = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sketches = materialise(
        docs.select("id", hasher.sketch("text").alias("sketch")).select(
            "id", "sketch.*"
        )
    )
    valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")

    unique_sketches = valid_sketches.groupBy("digest", "size", "buckets").agg(
        F.min("id").alias("id")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        members = materialise(_find_candidate_buckets(unique_sketches))
        sets_df = materialise(_build_shingle_sets(docs, members, hasher))
        groups = linked_components(_find_leader_edges(members, sets_df, threshold_pct))
        merge_edges = _find_follower_edges(
            _assign_groups(members, "id", groups), sets_df, threshold_pct, tile_shingles
        )

    canonical_ids = valid_sketches.groupBy("digest").agg(F.min("id").alias("original"))
    assigned = look_up(sketches, canonical_ids, ["digest"], "left")
    assigned = assigned.withColumn(
        "original", when(isnotnull("id"), coalesce("original", "id"))
    )
    assigned = _assign_groups(assigned, "original", groups)
    if not merge_edges.isEmpty():
        assigned = _assign_groups(assigned, "group", linked_components(merge_edges))
    return assigned.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("group").alias("component_id"),
        equal_null("id", "group").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options: object
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged. Rows sharing an id are all kept or dropped."""
    duplicate_ids = (
        group_near_duplicates(docs, id_column=id_column, **options)
        .filter("NOT kept")
        .select(id_column)
    )
    duplicate_ids = broadcast_if_small(materialise(duplicate_ids))
    return docs.join(duplicate_ids, docs[id_column] == duplicate_ids[id_column], "anti")


def _is_similar[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, threshold_pct: int
) -> T:
    return (100 + threshold_pct) * overlap >= threshold_pct * size_sum


def _assign_groups(rows: DataFrame, name: str, components: DataFrame) -> DataFrame:
    """Add ``group``: the component of the id in column ``name``, or the id itself if it has none."""
    joined = look_up(rows, components.toDF(name, "component"), [name], "left")
    return joined.withColumn("group", coalesce("component", name)).drop("component")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, along with each bucket's leader.

    The leader is the member with the smallest shingle set, as that is closest to the intersection of all members.
    """
    entries = sketches.select("id", "size", explode("buckets").alias("bucket"))
    rank = shiftleft("size", 32) + shiftrightunsigned(xxhash64("id"), 32)
    leaders = entries.groupBy("bucket").agg(
        min_by("id", rank).alias("leader"),
        F.min("size").alias("leader_size"),
        count("*").alias("members"),
    )
    return look_up(entries, leaders.filter("members > 1").drop("members"), ["bucket"])


def _build_shingle_sets(
    docs: DataFrame, members: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Recompute shingle sets for candidate documents only, since the sets take more storage than the texts."""
    candidate_docs = docs.join(
        broadcast_if_small(materialise(members.select("id").distinct())), "id", "semi"
    )
    sets_df = candidate_docs.select("id", hasher.shingle_set("text").alias("shingles"))
    return sets_df.groupBy("id").agg(F.max("shingles").alias("shingles"))


def _find_leader_edges(
    members: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    size_filter = 100 * col("leader_size") >= threshold_pct * col("size")
    pairs = (
        members.filter((col("id") != col("leader")) & size_filter)
        .select("id", "leader")
        .distinct()
    )
    pairs = pairs.join(sets_df.toDF("leader", "leader_shingles"), "leader").join(
        sets_df, "id"
    )
    overlap = size(array_intersect("shingles", "leader_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("leader_shingles")
    return pairs.filter(_is_similar(overlap, size_sum, threshold_pct)).select(
        "id", "leader"
    )


def _find_follower_edges(
    members: DataFrame, sets_df: DataFrame, threshold_pct: int, tile_shingles: int
) -> DataFrame:
    """Return pairs of groups connected by two similar followers (non-leader members) in the same bucket."""
    followers = members.filter("id != leader").select("bucket", "id", "group")
    unresolved = materialise(
        look_up(
            followers, _find_multi_group_keys(followers, "bucket"), ["bucket"], "semi"
        )
    )
    unresolved_ids = broadcast_if_small(
        materialise(unresolved.select("id", "group").distinct())
    )
    candidates = materialise(
        _filter_cross_group_candidates(
            sets_df.join(unresolved_ids, "id"), threshold_pct
        )
    )

    # Two documents can be similar only if the sum of their slack values is non-negative.
    entries = unresolved.drop("group").join(candidates.drop("shingles"), "id")
    max_slack = entries.groupBy("bucket").agg(
        F.max(struct("slack", "id")).alias("best")
    )
    entries = look_up(entries, max_slack, ["bucket"]).filter("slack + best.slack >= 0")
    # The same documents collide in many bands. Merge buckets with the same max-slack member to compare them once.
    entries = materialise(
        entries.select(col("best.id").alias("bucket"), "id", "group", "size").distinct()
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, threshold_pct)

    tiles = (
        _tiled(entries, tile_shingles)
        .join(candidates, "id")
        .groupBy("bucket", "row", "column")
    )
    return materialise(
        tiles.applyInArrow(
            find_edges, entries.select("group", col("group").alias("other")).schema
        )
    )


def _find_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg((F.min("group") < F.max("group")).alias("is_mixed"))
        .filter("is_mixed")
        .select(key)
    )


def _filter_cross_group_candidates(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return documents with enough cross-group shingles to reach the threshold, keeping only those shingles."""
    doc_shingles = sets_df.select(
        "id", "group", size("shingles").cast("long").alias("size"), "shingles"
    )
    doc_shingles = doc_shingles.select(
        "id", "group", "size", explode("shingles").alias("shingle")
    )
    cross_group_shingles = look_up(
        doc_shingles,
        _find_multi_group_keys(doc_shingles, "shingle"),
        ["shingle"],
        "semi",
    )
    max_overlap = size("shingles").cast("long")
    return (
        cross_group_shingles.groupBy("id", "group", "size")
        .agg(collect_list("shingle").alias("shingles"))
        .filter(100 * max_overlap >= threshold_pct * col("size"))
        .withColumn(
            "slack",
            (100 + threshold_pct) * max_overlap - 2 * threshold_pct * col("size"),
        )
    )


def _tiled(entries: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each bucket's members to a grid of comparison tiles.

    Grid columns partition all members, and grid rows partition the members outside the bucket's largest group.
    """
    by_group = entries.groupBy("bucket", "group").agg(
        F.sum(greatest("size", lit(_MIN_LOAD))).alias("load")
    )
    grids = by_group.groupBy("bucket").agg(
        F.max(struct("load", "group"))["group"].alias("largest"),
        ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("rows"),
        ceil(F.sum("load") / tile_shingles).alias("columns"),
    )
    tile_row, tile_column = (
        pmod(xxhash64("id"), col(dimension)) for dimension in ("rows", "columns")
    )
    target_tiles = transform(
        indices(col("rows")),
        lambda row: record(row=row, column=tile_column, asks=False),
    )
    probe_columns = indices(when(col("group") != col("largest"), col("columns")))
    probe_tiles = transform(
        probe_columns, lambda column: record(row=tile_row, column=column, asks=True)
    )
    with_grid = look_up(entries, grids.filter("rows > 0"), ["bucket"])
    return with_grid.select("bucket", "id", inline(concat(target_tiles, probe_tiles)))


def _find_spanning_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the edges of a spanning forest over the groups connected by similar documents in a tile."""
    group_ids = pc.unique(tile["group"])
    labels = pc.index_in(tile["group"], group_ids).to_numpy().copy()
    sizes = tile["size"].to_numpy()
    is_probe = tile["asks"].to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tile["shingles"]).to_numpy())
    shingles = (
        pc.list_flatten(tile["shingles"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )

    endpoints: list[int] = []
    for probe, (start, end) in enumerate(pairwise(offsets)):
        if is_probe[probe] and (labels != labels[probe]).any():
            in_probe = np.zeros(len(shingles), bool)
            in_probe[shingles[start:end]] = True
            overlap = np.add.reduceat(
                in_probe.take(shingles), offsets[:-1], dtype=np.int64
            )
            for other in set(
                labels[_is_similar(overlap, sizes + sizes[probe], threshold_pct)]
            ) - {labels[probe]}:
                endpoints += [labels[probe], other]
                labels[labels == other] = labels[probe]
    return pa.table(
        [group_ids.take(np.array(endpoints[side::2], np.int64)) for side in (0, 1)],
        ["group", "other"],
    )
