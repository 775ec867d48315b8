"""Map-side combiners for streams.

Except for aggregations, Spark's stateful operators shuffle every row, so all rows of a hot key reach one task.
These combiners reduce rows within each Arrow batch before the shuffle and leave the rest to the stateful operator.
Column metadata is preserved, including watermarks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def partial_deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` within each Arrow batch. Duplicates across batches remain."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(batch).select(keys).flatten()
            indexed = key_table.append_column("_row", pa.array(np.arange(len(batch))))
            first_rows = indexed.group_by(
                key_table.column_names, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def pack_timestamps(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Pre-aggregate timestamps into one row per key and Arrow batch.

    ``micros`` holds the distinct timestamps, ``copies`` their counts, and ``time_column`` the latest timestamp.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by([key, time_column], use_threads=False)
                .aggregate([([], "count_all")])
            )
            by_key = counts.append_column(
                "micros", counts[time_column].cast(pa.int64())
            ).group_by(key, use_threads=False)
            packed = by_key.aggregate(
                [(time_column, "max"), ("micros", "list"), ("count_all", "list")]
            )
            yield from packed.rename_columns(
                [key, time_column, "micros", "copies"]
            ).to_batches()

    events_df = df.select(key, time_column)
    array_fields = StructType.fromDDL("micros array<bigint>, copies array<bigint>")
    return events_df.mapInArrow(
        pack_batches, StructType([*events_df.schema, *array_fields])
    )
