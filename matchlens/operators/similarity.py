"""A set similarity self-join: MinHash LSH generates candidate pairs, and exact intersection counts verify them."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from matchlens.operators.joins import look_up
from matchlens.sources.folders import materialise

_SETS_PER_TILE = 1_000
_OWNERS_PER_TILE = 256
_FINGERPRINT_COLUMNS = ["size", "high", "low"]


def find_similar_sets(
    items: DataFrame, threshold: Fraction, min_size: int = 1, miss_rate: float = 0.005
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``items`` has the columns ``owner``, ``page`` and ``item``; duplicates are ignored. A set element is a
    (page, item) pair, and a page must have a bounded number of items: only single pages are held in memory.

    The result has ``owner_a`` < ``owner_b``, their exact intersection size (``shared``) and ``similarity``.
    A pair exactly at the threshold is missed with probability ``miss_rate``, a more similar one far less
    often. Identical sets are compared only once, however many owners they have.
    """
    pages = materialise(
        items.groupBy("owner", "page").agg(
            sort_array(collect_set("item")).alias("items")
        )
    )
    owners = _fingerprints(pages).filter(col("size") >= min_size)
    distinct_sets = materialise(
        owners.groupBy(*_FINGERPRINT_COLUMNS, "pages")
        .agg(F.min("owner").alias("owner"), count("*").alias("owners"))
        .withColumn("id", monotonically_increasing_id())
    )
    set_pages = materialise(
        look_up(pages, distinct_sets, ["owner"]).select(
            "id", "size", "pages", "page", "items"
        )
    )

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    size_a = col("size_a")
    size_b = col("size_b")
    shared = col("shared")
    buckets = materialise(
        _band_buckets(
            set_pages,
            *choose_lsh_params(distinct_sets.count(), float(threshold), miss_rate),
        )
    )
    candidates = (
        _candidate_pairs(buckets)
        .filter(meets_threshold(size_a, size_b) & meets_threshold(size_b, size_a))
        .distinct()
    )
    verified = _count_shared_items(candidates, set_pages).filter(
        meets_threshold(shared, size_a + size_b - shared)
    )
    identical = (
        distinct_sets.filter("owners > 1")
        .select("id", "id", "size", "size", "size")
        .toDF(*verified.columns)
    )
    return _expand_to_owner_pairs(
        verified.union(identical), owners, distinct_sets
    ).select(
        least("one", "other").alias("owner_a"),
        greatest("one", "other").alias("owner_b"),
        shared,
        (shared / (size_a + size_b - shared)).alias("similarity"),
    )


def _expand_to_owner_pairs(
    pairs: DataFrame, owners: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Expand each pair of sets into all pairs of their owners, ``one`` and ``other``.

    A set may have any number of owners, such as a route shared by a bot farm. Owners are hashed into tiles, and
    the tile pairs are repartitioned before they are exploded.
    """
    tiled_sets = distinct_sets.withColumn(
        "tiles", ceil(col("owners") / _OWNERS_PER_TILE)
    )
    owners_by_tile = (
        look_up(
            owners,
            tiled_sets.select(*_FINGERPRINT_COLUMNS, "id", "tiles"),
            _FINGERPRINT_COLUMNS,
        )
        .groupBy("id", pmod(xxhash64("owner"), "tiles").alias("tile"))
        .agg(collect_list("owner"))
    )
    for side in "ab":
        tiles = tiled_sets.select("id", explode(sequence(lit(0), col("tiles") - 1)))
        pairs = pairs.join(tiles.toDF(side, f"tile_{side}"), side)
    for side in "ab":
        pairs = pairs.join(
            owners_by_tile.toDF(side, f"tile_{side}", f"roster_{side}"),
            [side, f"tile_{side}"],
        )
    # A tile pair is small in bytes but expensive to expand, so the partition count is not left to adaptive execution.
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        pairs.filter("a != b OR tile_a <= tile_b")
        .repartition(num_partitions, "a", "tile_a", "b", "tile_b")
        .withColumn("one", explode("roster_a"))
        .withColumn("other", explode("roster_b"))
        .filter("a != b OR tile_a != tile_b OR one < other")
    )


def choose_lsh_params(
    num_sets: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Each tenfold increase in sets adds one hash per band, which keeps random collisions per set roughly constant.
    """
    hashes_per_band = max(3, math.ceil(math.log10(num_sets + 1)))
    return (
        math.ceil(
            math.log(miss_rate) / math.log1p(-min(threshold**hashes_per_band, 0.999))
        ),
        hashes_per_band,
    )


def _fingerprints(pages: DataFrame) -> DataFrame:
    """Compute each owner's number of ``pages``, and the ``size`` and 128-bit hash of its set."""
    return pages.groupBy("owner").agg(
        count("*").alias("pages"),
        F.sum(size("items")).alias("size"),
        bit_xor(xxhash64(lit(1), "page", "items")).alias("high"),
        bit_xor(xxhash64(lit(2), "page", "items")).alias("low"),
    )


def _band_buckets(set_pages: DataFrame, bands: int, hashes_per_band: int) -> DataFrame:
    """Compute each set's LSH ``bucket`` per band. Only multi-page sets need a shuffle to merge their MinHashes."""

    def minhash(index: int) -> Column:
        return array_min(
            transform("items", lambda item: xxhash64(lit(index), "seed", item))
        )

    minhash_cols = [f"minimum_{index}" for index in range(hashes_per_band)]
    signatures = (
        # Hashing costs far more than reading, so the input size underestimates the parallelism needed.
        set_pages.repartition(
            set_pages.sparkSession.sparkContext.defaultParallelism, "id", "page"
        )
        .withColumn("band", explode(sequence(lit(1), lit(bands))))
        .withColumn("seed", xxhash64("band", "page"))
        .withColumns({name: minhash(index) for index, name in enumerate(minhash_cols)})
    )
    single_page = signatures.filter("pages = 1").select(
        "id", "size", "band", *minhash_cols
    )
    multi_page = (
        signatures.filter("pages > 1").groupBy("id", "size", "band").min(*minhash_cols)
    )
    return single_page.union(multi_page).select(
        "id", "size", xxhash64(*minhash_cols).alias("bucket")
    )


def _candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Return set pairs ``a`` < ``b`` that share a bucket. Large buckets are salted into tiles to avoid skew."""
    shared_buckets = buckets.groupBy("bucket").count().filter("count > 1")
    tile_counts = shared_buckets.select(
        "bucket", ceil(col("count") / _SETS_PER_TILE).alias("tiles")
    )
    entries = materialise(look_up(buckets, tile_counts, ["bucket"]))
    replicated = entries.select(
        "id", "size", "bucket", explode(sequence(lit(0), col("tiles") - 1))
    )
    salted = entries.select("id", "size", "bucket", pmod(xxhash64("id"), "tiles"))
    return (
        replicated.toDF("a", "size_a", "bucket", "tile")
        .join(salted.toDF("b", "size_b", "bucket", "tile"), ["bucket", "tile"])
        .filter("a < b")
        .select("a", "b", "size_a", "size_b")
    )


def _count_shared_items(pairs: DataFrame, set_pages: DataFrame) -> DataFrame:
    pages = set_pages.select("id", "page", "items")
    return (
        pairs.join(pages.toDF("a", "page", "items_a"), "a")
        .join(pages.toDF("b", "page", "items_b"), ["b", "page"])
        .groupBy(*pairs.columns)
        .agg(F.sum(size(array_intersect("items_a", "items_b"))).alias("shared"))
    )
