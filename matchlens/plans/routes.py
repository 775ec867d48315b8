"""Detection of sessions with similar routes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, pmod, struct

from matchlens.functions.columns import present, record
from matchlens.operators.similarity import find_similar_sets
from matchlens.schemas import SESSION_KEYS
from matchlens.sources.dataset import read_events

# Routes are split into square tiles (pages) with this many cells per side. One page is centred on the map origin.
_CELLS_PER_PAGE = 256


def find_shared_routes(
    events: DataFrame,
    cell_metres: float = 10.0,
    min_cells: int = 8,
    min_similarity: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Find session pairs whose visited map cells have a Jaccard similarity of at least ``min_similarity``."""
    x, y = (floor(col(axis) / cell_metres) for axis in ("position_x", "position_y"))
    visited_cells = events.filter(
        present(*SESSION_KEYS, "position_x", "position_y")
    ).select(
        struct(*SESSION_KEYS).alias("owner"),
        record(
            x=floor(x / _CELLS_PER_PAGE + 0.5), y=floor(y / _CELLS_PER_PAGE + 0.5)
        ).alias("page"),
        (pmod(x, _CELLS_PER_PAGE) * _CELLS_PER_PAGE + pmod(y, _CELLS_PER_PAGE))
        .cast("int")
        .alias("item"),
    )
    pairs = find_similar_sets(visited_cells, min_similarity, min_cells)
    return pairs.select(
        "owner_a.*", "owner_b.*", col("shared").cast("int"), "similarity"
    ).toDF(
        "player_a", "session_a", "player_b", "session_b", "shared_cells", "similarity"
    )


def scripted_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session pairs with near-identical routes, a sign of bots running the same script."""
    return find_shared_routes(read_events(spark, data_dir))
