"""Micro-batch metadata and commit tracking for idempotent streaming sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlens.sources.folders import Folder


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. A replay after a failure has the same ``rows``, ``stream`` and ``number``."""

    rows: DataFrame
    stream: str
    number: int
    may_be_replay: bool

    @property
    def load_id(self) -> str:
        """An identifier for this batch that is unique across streams."""
        return f"load-{self.stream}-{self.number}"


class BatchCommitLog:
    """Commit status of the latest batch of each stream that appends to a table, stored as one file per stream.

    The log survives table rewrites, after which neither rows nor file names show whether a batch was committed.
    """

    _WHOLE = b" is whole"

    def __init__(self, folder: Folder):
        self._folder = folder

    def is_whole(self, batch: MicroBatch) -> bool:
        """Return whether a previous attempt fully committed the batch."""
        return self._folder.has(batch.stream) and self._folder.read(
            batch.stream
        ) == self._entry(batch)

    @contextmanager
    def storing(self, batch: MicroBatch) -> Iterator[None]:
        """Mark the batch as in progress, then as committed if the block exits without an error."""
        self._folder.mark(batch.stream)
        yield
        self._folder.write(batch.stream, self._entry(batch))

    def unfinished(self) -> list[str]:
        """Return the IDs of streams whose latest batch is in progress or was interrupted."""
        return [
            stream
            for stream in self._folder.names()
            if not self._folder.read(stream).endswith(self._WHOLE)
        ]

    def give_up(self) -> None:
        """Clear the in-progress status of all uncommitted batches. Use when their streams will never resume."""
        for stream in self.unfinished():
            self._folder.write(stream, b"what there is" + self._WHOLE)

    def _entry(self, batch: MicroBatch) -> bytes:
        return b"%d" % batch.number + self._WHOLE


def start_foreach_batch(
    writer: DataStreamWriter, write_batch: Callable[[MicroBatch], object]
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``, which must be idempotent."""
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        # The query ID is stored in the checkpoint, so load IDs stay unique when a new checkpoint resets batch IDs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(
            MicroBatch(batch_df, query_id, batch_id, may_be_replay=is_first_batch)
        )
        is_first_batch = False

    return writer.foreachBatch(process_batch).start()
