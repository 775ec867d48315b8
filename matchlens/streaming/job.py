"""Shared streaming job infrastructure: triggers, per-sink checkpoints and idempotent sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlens.functions.times import LATENESS_SECONDS, is_timely
from matchlens.operators.combiners import partial_deduplicate
from matchlens.session import session_settings
from matchlens.sources.batches import MicroBatch, start_foreach_batch
from matchlens.sources.folders import Folder
from matchlens.sources.lakehouse import HELPER_COLUMNS, Lakehouse
from matchlens.sources.replay import Replay
from matchlens.sources.tables import ByDayOf, Table

BY_ARRIVAL_DAY = ByDayOf("event_received", "received_date")
BY_BROKER_DAY = ByDayOf("broker_time", "received_date")

# On-time events can be skewed by the full lateness bound in either direction. Add one second because
# Spark drops rows that fall exactly on the watermark.
WATERMARK_DELAY_SECONDS = 2 * LATENESS_SECONDS + 1

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """Sink and trigger configuration for a streaming job. Uses RocksDB unless the session sets a state store.

    Attributes:
        checkpoints: Checkpoint root directory. Defaults to a directory under the lakehouse root.
        interval: Trigger interval. If ``None``, the job processes all available data and stops.
        state_partitions: Number of state partitions, fixed when a query first starts. Defaults to the
            session's shuffle partitions.
    """

    lakehouse: Lakehouse
    checkpoints: str | None = None
    interval: str | None = "10 seconds"
    state_partitions: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "StreamJob":
        """Create a run-once job that writes to an empty scratch lakehouse."""
        return cls(Lakehouse.scratch(spark), interval=None)

    @property
    def spark(self) -> SparkSession:
        """The job's Spark session."""
        return self.lakehouse.spark

    def checkpoint(self, sink_name: str) -> str:
        """Return the checkpoint location for a sink."""
        return f"{self.checkpoints or self.lakehouse.path('checkpoints')}/{sink_name}"

    def fixed_at_first_start(
        self, sink_name: str, name: str, initial_value: int
    ) -> int:
        """Return a setting that the sink's checkpoint depends on, persisting ``initial_value`` on first start."""
        checkpoint_dir = Folder(self.spark, self.checkpoint(sink_name))
        if checkpoint_dir.has(name) and (stored_value := checkpoint_dir.read(name)):
            return int(stored_value)
        checkpoint_dir.write(name, b"%d" % initial_value)
        return initial_value

    @contextmanager
    def writer(
        self, sink_name: str, df: DataFrame, mode: str = "append"
    ) -> Iterator[DataStreamWriter]:
        """Yield a writer with the job's trigger and the sink's checkpoint. Start it inside the ``with`` block.

        A query copies the session config on start, so the job's overrides only need to apply until then.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, self._settings()):
            yield (
                df.writeStream.queryName(f"{self.lakehouse.prefix}{sink_name}")
                .outputMode(mode)
                .trigger(**trigger)
                .option("checkpointLocation", self.checkpoint(sink_name))
            )

    def each_batch(
        self,
        sink_name: str,
        df: DataFrame,
        write_batch: Callable[[MicroBatch], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent."""
        with self.writer(sink_name, df, mode) as writer:
            return start_foreach_batch(writer, write_batch)

    def append_to(self, table: Table, df: DataFrame) -> StreamingQuery:
        """Append exactly once to a table that batch jobs may also rewrite between runs."""
        table.create()
        with self.writer(table.short_name, df) as writer:
            return table.start_appending(writer)

    def log_to(
        self, layer: str, name: str, df: DataFrame, partitioning: ByDayOf
    ) -> StreamingQuery:
        """Append exactly once via Spark's file sink, or Iceberg if configured. This query must be the only writer."""
        table = self.lakehouse.table(layer, name, dict(df.dtypes), partitioning)
        if self.lakehouse.iceberg_catalog:
            return self.append_to(table, df)
        with self.writer(
            name, df.withColumn(partitioning.column, partitioning.value())
        ) as writer:
            return writer.toTable(
                table.name,
                format="parquet",
                partitionBy=partitioning.column,
                path=table.location,
            )

    def read_log(self, layer: str, name: str) -> DataFrame:
        """Read the rows committed by ``log_to``."""
        table_name = f"{self.lakehouse.namespace(layer)}.{name}"
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name).drop(*HELPER_COLUMNS)

    def timely(
        self, name: str, events: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, StreamingQuery]:
        """Return the watermarked on-time events matching ``condition``, and a query that quarantines the rest.

        Rejected rows go to ``<name>_set_aside``. Filtering happens before watermarking, so bad timestamps
        cannot advance the watermark and cause valid rows to be dropped.
        """
        is_valid = is_timely() if condition is None else is_timely() & condition
        quarantine_query = self.log_to(
            "bronze", f"{name}_set_aside", events.filter(~is_valid), BY_ARRIVAL_DAY
        )
        return (
            events.filter(is_valid).withWatermark(
                "event_time", f"{WATERMARK_DELAY_SECONDS} seconds"
            ),
            quarantine_query,
        )

    def distinct(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Deduplicate on ``keys`` (all columns by default), tolerating heavily skewed keys."""
        keys = list(keys or df.columns)
        return partial_deduplicate(df, keys).dropDuplicates(keys)

    def wait(self, queries: Sequence[StreamingQuery]) -> None:
        """Block until any query terminates, or until all do for a run-once job. Raise if a query failed."""
        try:
            while self.interval and all(query.isActive for query in queries):
                queries[0].awaitTermination(1)
            for query in queries:
                if not self.interval or not query.isActive:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _settings(self) -> dict[str, object]:
        settings = {
            # No-data batches only finalize windows, which a run-once job defers to its next run.
            "spark.sql.streaming.noDataMicroBatches.enabled": bool(self.interval),
            # Merge sessions within each partition first to avoid shuffling every row of a very active player.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
            _STATE_STORE_SETTING: self.spark.conf.get(
                _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
            ),
            # Upload only the state changes from each batch.
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        return settings


JobStarter = Callable[[DataFrame, StreamJob], Sequence[StreamingQuery]]


def run_once(start_job: JobStarter, stream_df: DataFrame) -> StreamJob:
    """Run a job on the currently available data in a scratch lakehouse, and return the finished job."""
    job = StreamJob.scratch(stream_df.sparkSession)
    job.wait(start_job(stream_df, job))
    return job


def run_replay(
    start_job: JobStarter, df: DataFrame, arrival: str = "event_received"
) -> StreamJob:
    """Replay historical rows through a job in arrival order, and return the finished job.

    The job restarts from its checkpoints for each slice of the history.
    """
    replay = Replay(df, arrival)
    job = replace(StreamJob.scratch(df.sparkSession), state_partitions=replay.tasks)
    for stream_df in replay.deliveries():
        job.wait(start_job(stream_df, job))
    return job
