"""Replay stored rows as a stream, so that a streaming job can run over historical data."""

import math
from collections.abc import Iterator

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from matchlens.sources.folders import Folder, ScratchFolder, new_scratch_path

MIN_SLICES_SETTING = "spark.matchlens.replay.minSlices"

_MAX_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 16_000
_MAX_FILES_PER_TASK = 8


class Replay:
    """Splits rows into slices by ``arrival`` time and feeds them to a stream in order.

    Each slice is sized to fit in one micro-batch on the cluster, so a longer history produces more slices
    rather than larger ones. Rows with the same arrival time stay in the same slice.

    Attributes:
        tasks: Number of parallel tasks needed to process a slice.
    """

    def __init__(self, rows: DataFrame, arrival: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = ScratchFolder(
            self._spark, new_scratch_path(self._spark, "replay")
        )
        cores = self._spark.sparkContext.defaultParallelism
        row_count = rows.count()
        required_slices = math.ceil(row_count / cores / _MAX_ROWS_PER_TASK)
        self._slices = (
            max(required_slices, int(self._spark.conf.get(MIN_SLICES_SETTING, "2")))
            if row_count
            else 1
        )
        self.tasks = max(
            1, min(cores, math.ceil(row_count / self._slices / _MIN_ROWS_PER_TASK))
        )

        sliced_df = _with_slice(rows, arrival, self._slices)
        if self._slices > _MAX_FILES_PER_TASK:
            sliced_df = sliced_df.hint("rebalance", "slice")
        sliced_df.write.partitionBy("slice").parquet(f"{self._folder.path}/waiting")
        Folder(self._spark, f"{self._folder.path}/inbox").make()

    def deliveries(self) -> Iterator[DataFrame]:
        """Move each slice into the inbox directory in turn and yield a streaming DataFrame that reads it.

        The consumer must finish processing a slice before requesting the next. Ordering then depends on
        neither file modification times nor atomic renames, which object stores lack. Processed slices are
        discarded, so the directory that the stream has to list never grows.
        """
        for slice_id in range(self._slices):
            if self._folder.has(f"waiting/slice={slice_id}"):
                self._folder.move(f"waiting/slice={slice_id}", f"inbox/{slice_id}")
            elif slice_id:
                continue
            reader = self._spark.readStream.schema(self._schema).option(
                "recursiveFileLookup", True
            )
            yield reader.parquet(f"{self._folder.path}/inbox")
            self._folder.discard(f"inbox/{slice_id}")
        self._folder.discard()


def _with_slice(rows: DataFrame, arrival: str, slices: int) -> DataFrame:
    if slices == 1:
        return rows.withColumn("slice", lit(0))
    arrival_df = rows.withColumn("_arrival", unix_micros(arrival))
    binner = QuantileDiscretizer(
        numBuckets=slices,
        relativeError=0.05 / slices,
        inputCol="_arrival",
        outputCol="slice",
    )
    return (
        binner.fit(arrival_df)
        .transform(arrival_df)
        .select(*rows.columns, col("slice").cast("int"))
    )
