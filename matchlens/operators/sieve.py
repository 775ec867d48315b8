"""A Bloom filter stored as a small table, used to pre-filter rows against a very large set of keys.

It has no false negatives but some false positives, so an exact check must follow. Its size is bounded regardless of
the number of keys, so it is always broadcast, and the rows it rules out need no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from matchlens.functions.columns import present
from matchlens.sources.folders import materialise

_WORDS = 2**20


def bloom_filter_sql(source: str, hash_expr: str) -> str:
    """Return SQL that builds a Bloom filter from the 64-bit hash expression ``hash_expr`` over ``source``."""
    return f"SELECT {_word_index_sql(hash_expr)} AS sieve_word, bit_or({_bits(hash_expr)}) AS sieve_bits FROM {source} GROUP BY ALL"


def in_sieve(hash_expr: str) -> str:
    """Return the SQL join condition for probing a Bloom filter. At most one filter row matches."""
    return f"{_word_index_sql(hash_expr)} = sieve_word AND ({_bits(hash_expr)} & ~sieve_bits) = 0"


def build_bloom_filter(rows: DataFrame, hash_expr: str) -> DataFrame:
    """Run ``bloom_filter_sql`` over ``rows`` and materialise the result."""
    return materialise(
        rows.sparkSession.sql(bloom_filter_sql("{rows}", hash_expr), rows=rows)
    )


def build_duplicate_key_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the duplicate keys. Only the key hashes are shuffled."""
    hash_counts = (
        rows.filter(present(key)).groupBy(xxhash64(key).alias("hashed")).count()
    )
    return build_bloom_filter(hash_counts.filter("count > 1"), "hashed")


def probe_bloom_filter(
    rows: DataFrame, key: str, sieve: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name``: whether the filter may contain the key's ``xxhash64``. False for a null key."""
    joined = rows.join(
        broadcast(sieve), present(key) & expr(in_sieve(f"xxhash64({key})")), "left"
    )
    return joined.withColumn(name, present("sieve_word")).drop(*sieve.columns)


def _word_index_sql(hash_expr: str) -> str:
    return f"({hash_expr} & {_WORDS - 1})"


def _bits(hash_expr: str) -> str:
    bit_masks = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return f"({' | '.join(bit_masks)})"
