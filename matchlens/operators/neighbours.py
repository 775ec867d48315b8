"""Exact k-nearest-neighbour search in low dimensions, without a cross join."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from matchlens.functions.columns import present
from matchlens.operators.joins import look_up
from matchlens.operators.ranking import top_n_per_key
from matchlens.schemas import to_ddl
from matchlens.sources.folders import materialise

# The depth bounds the size of the collected sample, the tree sent to tasks, and the per-cell broadcast.
_MAX_DEPTH = 16
_SAMPLES_PER_CELL = 16
_SHARD_QUERIES = 20_000
_DISTANCES_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class Cells:
    """A complete k-d tree that partitions space into cells. Node n has children 2n and 2n+1; the root is 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Recursively split the sample at the median of its highest-variance axis. No reachable cell is empty."""
        axes = np.zeros(2**depth, dtype=int)
        splits = np.full(2**depth, np.inf)
        pending = {1: sample}
        for node in range(1, 2**depth):
            points = pending.pop(node)
            if len(points) and np.ptp(points, axis=0).any():
                axes[node] = np.where(
                    np.ptp(points, axis=0) > 0, points.std(axis=0), -1
                ).argmax()
                values = np.sort(points[:, axes[node]])
                splits[node] = max(
                    values[len(values) // 2], values[values > values[0]][0]
                )
            is_right = points[:, axes[node]] >= splits[node]
            pending[2 * node], pending[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(depth, axes, splits)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axes[node]] >= self.cuts[node]
            )
        return node

    def within(self, points: np.ndarray, radii: np.ndarray) -> pa.ListArray:
        """Return, for each point, its own cell and every cell closer than its search radius."""
        row = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        gaps = np.zeros_like(points)
        for _ in range(self.depth):
            axis = self.axes[node]
            offset = points[row, axis] - self.cuts[node]
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(row)), axis] = offset
            crosses_split = np.linalg.norm(far_gaps, axis=1) < radii[row]
            near_child = 2 * node + (offset >= 0)
            row = np.concatenate([row, row[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        by_row = np.argsort(row, kind="stable")
        return pa.ListArray.from_arrays(
            np.searchsorted(row[by_row], np.arange(len(points) + 1)), node[by_row]
        )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, cell_size: int = 2048
) -> DataFrame:
    """Return the ``count`` nearest candidates per query as ``id``, ``neighbour``, ``distance`` and ``place``.

    Both inputs have ``id`` and ``point``, an array of doubles, and should be cheap to read. Each query first
    searches its own cell, and then only the cells that could contain a closer neighbour.
    """
    # At most `count` candidates with the same point can be returned, so drop the rest to limit skew from duplicates.
    candidates = materialise(
        top_n_per_key(candidates, ["point"], ["id"], count).drop("place")
    )
    cells = _fit_cells(candidates, cell_size)

    @arrow_udf("bigint")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(cells.home(_to_matrix(points)))

    @arrow_udf("array<bigint>")
    def find_nearby_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
        return cells.within(_to_matrix(points), radii.to_numpy())

    candidates = candidates.withColumn("cell", assign_cell("point"))
    local_matches = materialise(
        _search_cells(
            queries.withColumn("cell", assign_cell("point")), candidates, count
        )
    )
    probes = local_matches.where(present("radius")).select(
        "id",
        "point",
        explode(
            array_except(find_nearby_cells("point", "radius"), array("cell"))
        ).alias("cell"),
    )
    matches = local_matches.unionByName(
        _search_cells(probes, candidates, count)
    ).select("id", "neighbour", "distance")
    return top_n_per_key(matches, ["id"], ["distance", "neighbour"], count)


def _fit_cells(candidates: DataFrame, cell_size: int) -> Cells:
    row_count = candidates.count()
    depth = min(_MAX_DEPTH, math.ceil(math.log2(max(1, row_count / cell_size))))
    if depth == 0:
        return Cells.fit(np.empty((0, 1)), 0)
    sample = candidates.select("point").sample(
        min(1.0, _SAMPLES_PER_CELL * 2**depth / row_count), seed=1
    )
    return Cells.fit(_to_matrix(sample.toArrow()["point"].combine_chunks()), depth)


def _to_matrix(points: pa.Array) -> np.ndarray:
    return (
        points.flatten().to_numpy().reshape(len(points), -1)
        if len(points)
        else np.empty((0, 1))
    )


def _search_cells(probes: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Find the nearest candidates in each probed cell. One row per probe has the ``radius`` still to be searched."""
    # Salt the queries of a hot cell into shards and replicate the cell's candidates to each shard.
    shard_counts = broadcast(
        probes.groupBy("cell").agg(ceil(F.count("*") / _SHARD_QUERIES).alias("shards"))
    )
    salted_queries = look_up(probes, shard_counts, ["cell"]).select(
        "id", "point", "cell", pmod(xxhash64("id"), "shards").alias("shard")
    )
    replicated_candidates = (
        look_up(candidates, shard_counts, ["cell"])
        .select("id", "point", "cell", explode(sequence(lit(0), col("shards") - 1)))
        .toDF("neighbour", "spot", "their_cell", "their_shard")
    )

    def search_cell(queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        points = _to_matrix(queries["point"].combine_chunks())
        candidate_points = _to_matrix(cell_candidates["spot"].combine_chunks())
        indices, distances = _k_nearest(points, candidate_points, count)
        radii = np.full(distances.shape, np.nan)
        radii[:, :1] = distances[:, -1:] if indices.shape[1] == count else np.inf
        return (
            queries.take(np.repeat(np.arange(len(queries)), indices.shape[1]))
            .append_column(
                "neighbour", cell_candidates["neighbour"].take(indices.ravel())
            )
            .append_column("distance", pa.array(distances.ravel()))
            .append_column("radius", pa.array(radii.ravel(), from_pandas=True))
        )

    result_fields = {
        "neighbour": dict(candidates.dtypes)["id"],
        "distance": "double",
        "radius": "double",
    }
    cogrouped = salted_queries.groupBy("cell", "shard").cogroup(
        replicated_candidates.groupBy("their_cell", "their_shard")
    )
    return cogrouped.applyInArrow(
        search_cell, to_ddl(dict(salted_queries.dtypes) | result_fields)
    )


def _k_nearest(
    points: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's nearest candidates, with the farthest of them last."""
    count = min(count, len(candidates))
    indices = np.empty((len(points), count), dtype=int)
    distances = np.empty((len(points), count))
    block_size = _DISTANCES_PER_BLOCK // (len(candidates) + 1) + 1
    for start in range(0, len(points) if count else 0, block_size):
        block = slice(start, start + block_size)
        sq_distances = sum(
            (points[block, axis, None] - candidates[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
        indices[block] = np.argpartition(sq_distances, count - 1, axis=1)[:, :count]
        distances[block] = np.sqrt(
            np.take_along_axis(sq_distances, indices[block], axis=1)
        )
    return indices, distances
