"""128-bit SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku, Jain and Das Sarma, 2007).

Each bit is the sign of a weighted sum over a text's terms: a term adds its weight if its hash has that bit set, and
subtracts it otherwise. Texts that share most of their terms therefore agree in most bits.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from matchlens.functions.columns import present, sum_of
from matchlens.llm.batches import (
    flatten_to_bytes,
    count_shingles,
    lengths_to_offsets,
    apply_text_udf,
    splitmix64_finalise,
)
from matchlens.llm.expressions import indices
from matchlens.operators.graph import linked_components, union_pairs
from matchlens.operators.joins import look_up
from matchlens.sources.folders import materialise

BITS = 128
_HEX_DIGITS = BITS // 4
# Lookup table from a byte value to the signs of its eight bits: +1 if set, otherwise -1.
_BIT_SIGNS_BY_BYTE = (
    2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
)


def fingerprint(text: Column | str, width: int = 2) -> Column:
    """Return the SimHash of the full text as 32 hexadecimal digits.

    Terms are shingles of ``width`` words, ignoring ASCII case and whitespace differences. A term that occurs n times
    has weight 1 + floor(log2 n). A zero sum gives a zero bit, so null, empty or blank text hashes to all zeros.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        terms, counts, offsets = count_shingles(texts, width)
        weights = np.frexp(counts)[1].astype(np.float64)
        hash_bytes = (
            np.stack([terms, splitmix64_finalise(terms)], axis=1)
            .astype("<u8")
            .view(np.uint8)
        )
        bin_offsets = 256 * np.repeat(np.arange(len(texts)), np.diff(offsets))
        # Summing weights per byte value first takes an eighth of the work of summing per bit.
        bit_sums = [
            np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(-1, 256)
            @ _BIT_SIGNS_BY_BYTE
            for byte in hash_bytes.T
        ]
        return pa.array(
            [
                bits.tobytes().hex()
                for bits in np.packbits(np.hstack(bit_sums) > 0, axis=1)
            ],
            pa.string(),
        )

    return apply_text_udf(compute_simhash, text, "string")


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Return the number of bits in which two fingerprints differ, or null if either is null."""

    def parse_uint32(digits: Column | str, start: int) -> Column:
        return conv(substring(digits, start + 1, 8), 16, 10).cast("long")

    return sum_of(
        bit_count(parse_uint32(left, i).bitwiseXOR(parse_uint32(right, i)))
        for i in range(0, _HEX_DIGITS, 8)
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def group_fingerprints(
    df: DataFrame,
    radius: int = 6,
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
    tile_size: int = 512,
) -> DataFrame:
    """Add ``n_links`` (the number of other rows within the Hamming radius) and ``class_id`` (the component's min id).

    Fingerprints are split into ``radius + 2`` blocks, so any two within the radius share at least two blocks. Each
    pair of blocks keys a hash table, and only rows with the same key are compared; the search is still exact. Equal
    fingerprints are searched once, and a hot key with more than ``tile_size`` distinct ones is salted across tasks.

    ``df`` is read twice and should be materialised. A row with a null id or fingerprint has no links and forms its
    own class. Duplicate rows link to each other. Existing ``n_links`` and ``class_id`` columns are replaced.
    """
    if not 0 <= radius <= _HEX_DIGITS - 2:
        raise ValueError(f"the radius must be between 0 and {_HEX_DIGITS - 2}")
    valid_df = df.select(
        col(id_column).alias("id"), col(fingerprint_column).alias("digits")
    ).dropna()
    distinct = materialise(
        valid_df.groupBy("digits").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_neighbours(batch, radius) for batch in batches)

    match_schema = distinct.select(
        "id", col("id").alias("linked"), col("copies").alias("partners")
    ).schema
    matches = materialise(
        _build_tiles(distinct, radius, tile_size).mapInArrow(search_tiles, match_schema)
    )
    neighbour_counts = matches.groupBy("id").agg(F.sum("partners").alias("partners"))
    components = linked_components(matches.select("id", "linked")).toDF(
        "id", "component"
    )
    classes = (
        distinct.join(neighbour_counts, "id", "left")
        .join(components, "id", "left")
        .select(
            col("digits").alias(fingerprint_column),
            coalesce("component", "id").alias("class_id"),
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        )
    )
    joined = look_up(
        df.drop("class_id", "n_links"), classes, [fingerprint_column], "left"
    )
    defaults = {"class_id": col(id_column), "n_links": 0}
    is_valid = present(id_column, fingerprint_column)
    return joined.withColumns(
        {name: when(is_valid, col(name)).otherwise(defaults[name]) for name in defaults}
    )


def _get_block_bounds(radius: int) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` range of hex digits for each block."""
    return list(
        pairwise(_HEX_DIGITS * block // (radius + 2) for block in range(radius + 3))
    )


def _build_tiles(distinct: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Collect the ``members`` that share a key in each ``table``. Hot keys are salted, with one tile per salt pair."""
    blocks = [
        substring("digits", start + 1, end - start)
        for start, end in _get_block_bounds(radius)
    ]
    keys = array(*(xxhash64(*block_pair) for block_pair in combinations(blocks, 2)))
    entries = distinct.select(
        "id",
        "copies",
        unhex("digits").alias("bits"),
        posexplode(keys).alias("table", "key"),
    )
    shared_keys = entries.groupBy("table", "key").count().filter("count > 1")

    n_salts = ceil(col("count") / tile_size)
    salted = look_up(entries, shared_keys, ["table", "key"]).withColumn(
        "lot", pmod(xxhash64("bits"), n_salts)
    )
    return (
        salted.withColumn("other_lot", explode(indices(n_salts)))
        .groupBy(
            "table",
            "key",
            least("lot", "other_lot").alias("low"),
            greatest("lot", "other_lot").alias("high"),
        )
        .agg(collect_list(struct("id", "copies", "bits", "lot")).alias("members"))
        .select("table", (col("low") == col("high")).alias("is_one_lot"), "members")
    )


def _find_neighbours(tiles: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """For each member with neighbours in its tile, return their count (including duplicates) and its component root."""
    sizes = pc.list_value_length(tiles["members"]).to_numpy()
    ids, copies, bits, salts = tiles["members"].flatten().flatten()
    copies = copies.to_numpy()
    bits = flatten_to_bytes(bits)[0].view(np.uint64).reshape(-1, 2)
    salts = salts.to_numpy()
    tile = np.repeat(np.arange(len(sizes)), sizes)
    ends = lengths_to_offsets(sizes)[1:][tile]
    tables = tiles["table"].to_numpy()[tile]
    is_single_salt = tiles["is_one_lot"].to_numpy(zero_copy_only=False)[tile]

    hex_masks = (
        ("0" * start + "f" * (end - start)).ljust(_HEX_DIGITS, "0")
        for start, end in _get_block_bounds(radius)
    )
    block_masks = [np.frombuffer(bytes.fromhex(mask), np.uint64) for mask in hex_masks]
    key_masks = np.array(
        [mask_a | mask_b for mask_a, mask_b in combinations(block_masks, 2)]
    )

    n_neighbours = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    probes = np.arange(len(tile))
    for shift in range(1, sizes.max(initial=0)):
        probes = probes[probes + shift < ends[probes]]
        differences = bits.take(probes, axis=0) ^ bits.take(probes + shift, axis=0)
        within_radius = np.add(*np.bitwise_count(differences).T) <= radius
        left = probes[within_radius]
        differences = differences[within_radius]
        # Avoid double counting: count a pair only in the first table where it collides, and in only one tile.
        first_table = (differences[:, None] & key_masks).any(axis=2).argmin(axis=1)
        left = left[
            (first_table == tables[left])
            & (is_single_salt[left] | (salts[left] != salts[left + shift]))
        ]
        n_neighbours[left] += copies[left + shift]
        n_neighbours[left + shift] += copies[left]
        union_pairs(root, left, left + shift)
    hits = np.flatnonzero(n_neighbours)
    return pa.record_batch(
        [ids.take(hits), ids.take(root[hits]), n_neighbours[hits]],
        ["id", "linked", "partners"],
    )
