"""Bucket the static side of an iterative join so that only the other side is shuffled."""

import math
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from matchlens.operators.groups import max_group_rows
from matchlens.operators.joins import look_up
from matchlens.sources.folders import materialise, new_scratch_path


@dataclass(frozen=True)
class BucketedJoinSide:
    """Rows bucketed and sorted by ``key`` and a salt. Each hot key is split across ``_shares`` salt values."""

    rows: DataFrame
    key: str
    hot_keys: DataFrame

    @classmethod
    def store(cls, df: DataFrame, key: str) -> Self:
        """Write ``df`` as a salted, bucketed table. It is scanned several times, so it should be cheap to read."""
        spark = df.sparkSession
        max_rows = max_group_rows(df.sparkSession)
        salt_counts_df = df.groupBy(key).agg(
            ceil(count("*") / max_rows).alias("_shares")
        )
        hot_keys_df = materialise(salt_counts_df.filter("_shares > 1"))
        salt = zeroifnull(pmod(xxhash64(*df.columns), "_shares"))
        salted_df = look_up(df, hot_keys_df, [key], "left").select(
            *df.columns, salt.alias("_salt")
        )

        num_buckets = max(
            1,
            min(
                math.ceil(df.count() / max_rows),
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            ),
        )
        namespace = f"join_{uuid.uuid4().hex}"
        scratch_path = new_scratch_path(spark, "join")
        # Only catalog tables retain bucketing metadata. The files stay readable after the catalog entry is dropped.
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION :path",
            args={"path": f"{scratch_path}/namespace"},
        )
        writer = (
            salted_df.repartition(num_buckets, key, "_salt")
            .write.bucketBy(num_buckets, key, "_salt")
            .sortBy(key, "_salt")
        )
        writer.saveAsTable(
            f"{namespace}.side", format="parquet", path=f"{scratch_path}/rows"
        )
        bucketed_df = spark.table(f"{namespace}.side")
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
        return cls(bucketed_df, key, hot_keys_df)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with one row per key, replicating hot keys' rows for each salt value."""
        salts = explode(sequence(lit(0), coalesce("_shares", lit(1)) - 1)).alias(
            "_salt"
        )
        replicated_df = lookup_df.join(self.hot_keys, self.key, "left").select(
            *lookup_df.columns, salts
        )
        return self.rows.join(replicated_df, [self.key, "_salt"], how).drop("_salt")
