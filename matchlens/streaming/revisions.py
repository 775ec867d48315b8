"""Merge-on-read tables for streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from matchlens.operators.ranking import latest
from matchlens.schemas import Columns
from matchlens.sources.batches import MicroBatch
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.tables import Partitioning, Table
from matchlens.sources.views import publish_view
from matchlens.streaming.job import StreamJob


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table whose upsert cost scales with batch size rather than table size.

    Each micro-batch is appended to ``<name>_revisions`` with its batch ID as ``revision``, and the view
    ``<name>`` exposes the latest row per key. A replayed batch only adds duplicates, which the view removes.
    Batch IDs come from the checkpoint, so the table and checkpoint must be kept or reset together.

    Attributes:
        order: Columns that determine the latest row per key, with arrival order as the tiebreaker.
        stands: SQL predicate. A key is treated as deleted if its latest row does not satisfy it.
        fold_every: Number of batches between compactions, which remove superseded revisions.
    """

    lakehouse: Lakehouse
    name: str
    columns: Columns
    keys: Sequence[str]
    partitioning: Partitioning
    order: Sequence[str] = ()
    stands: str = "true"
    fold_every: int = 360

    @cached_property
    def revisions(self) -> Table:
        """The backing table, including all revisions not yet removed by compaction."""
        columns = {**self.columns, "revision": "bigint"}
        return self.lakehouse.table(
            "silver", f"{self.name}_revisions", columns, self.partitioning
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        revisions_df = self.revisions.attach().read()
        return self.lakehouse.spark.sql(
            f"WITH source AS (SELECT * FROM {{stored}}) {self._current}",
            stored=revisions_df,
        )

    def follow(self, job: StreamJob, stream_df: DataFrame) -> StreamingQuery:
        """Start upserting a stream. Without an ``order``, each batch must have at most one row per key."""

        def write_batch(batch: MicroBatch) -> None:
            if batch.number and batch.number % self.fold_every == 0:
                self._fold(batch.number)
            updates_df = (
                latest(batch.rows, self.keys, self.order) if self.order else batch.rows
            )
            self.revisions.append(updates_df.withColumn("revision", lit(batch.number)))

        publish_view(
            self.lakehouse,
            "silver",
            self.name,
            self.revisions.create().short_name,
            self._current,
        )
        return job.each_batch(self.name, stream_df, write_batch, mode="update")

    @property
    def _current(self) -> str:
        order_by_sql = ", ".join(f"{name} DESC" for name in (*self.order, "revision"))
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_by_sql})"
        ranked_sql = f"SELECT *, {row_number_sql} AS place FROM source"
        return f"SELECT {', '.join(self.columns)} FROM ({ranked_sql}) WHERE place = 1 AND ({self.stands})"

    def _fold(self, batch_id: int) -> None:
        uncompacted_df = self.revisions.read().filter(
            col("revision") >= batch_id - self.fold_every
        )
        self.revisions.merge(
            uncompacted_df, lambda df: latest(df, self.keys, [*self.order, "revision"])
        )
