"""Partitioned tables in the Spark catalog and their read and write operations.

Streaming and batch jobs share these tables, so a table written by a stream can later be compacted or have
player data erased. A partition is identified by its value as a string, since incorrect clocks can produce
dates outside Python's date range. ``None`` identifies the partition for null timestamps.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from matchlens.functions.columns import reusable
from matchlens.functions.times import ALL_DAYS, DayRange, day_order, utc_day
from matchlens.schemas import Columns, to_ddl
from matchlens.sources.batches import MicroBatch

Partitions = Collection[str | None]

# More than one, since the latest partitions often contain only a few rows caused by clock skew.
_INITIAL_LOOKBACK_DAYS = 4


@dataclass(frozen=True)
class ByDayOf:
    """One partition per UTC day of a timestamp column."""

    timestamp: str
    column: str = "event_date"
    data_type: ClassVar[str] = "date"

    @reusable
    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return utc_day(self.timestamp)


@dataclass(frozen=True)
class ByDate:
    """One partition per value of a declared date column."""

    column: str
    data_type: ClassVar[str] = "date"

    @reusable
    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return col(self.column)


@dataclass(frozen=True)
class ByPlayer:
    """Hash partitioning by player into a fixed number of buckets, so that a small load rewrites only a few."""

    buckets: int
    column: ClassVar[str] = "player_bucket"
    data_type: ClassVar[str] = "int"

    @reusable
    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return pmod(xxhash64("player_id"), self.buckets).cast("int")


Partitioning = ByDayOf | ByDate | ByPlayer


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the partitions they were written to."""

    rows: int = 0
    partitions: frozenset[str | None] = frozenset()


@dataclass(frozen=True)
class Table(ABC):
    """A catalog table identified by ``name``. Reads return the declared columns, without a derived partition column."""

    spark: SparkSession
    name: str
    location: str
    columns: Columns
    partitioning: Partitioning

    @abstractmethod
    def attach(self) -> Self:
        """Prepare the table for reading, registering it in the catalog if it is missing."""

    def create(self) -> Self:
        """Prepare the table for writing, preserving any existing data."""
        return self.attach()

    @abstractmethod
    def append(self, df: DataFrame) -> WriteResult:
        """Append rows to the table."""

    @abstractmethod
    def start_appending(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query that appends each row exactly once."""

    @abstractmethod
    def clear(self, partitions: Partitions) -> None:
        """Delete all rows in the given partitions."""

    def append_batch(self, batch: MicroBatch) -> WriteResult:
        """Append a micro-batch exactly once. By default, a replayed batch skips rows already in the table."""
        df = self._declared(batch.rows)
        if batch.may_be_replay:
            df = df.exceptAll(self.read_partitions(self.partitions_of(df)))
        return self.append(df)

    def replace(self, df: DataFrame, partitions: Partitions = ()) -> WriteResult:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``partitions``."""
        result = self._overwrite(df)
        if stale_partitions := set(partitions) - result.partitions:
            self.clear(stale_partitions)
        return result

    def rewrite(self, df: DataFrame, partitions: Partitions) -> WriteResult:
        """Like ``replace``, but for rows derived from the same ``partitions``. No data is lost if interrupted."""
        return self.replace(df, partitions)

    def merge(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> WriteResult:
        """Rewrite the partitions affected by ``changes_df`` by applying ``merge_fn`` to their existing rows."""
        partitions = self.partitions_of(changes_df)
        return self.rewrite(merge_fn(self.read_partitions(partitions)), partitions)

    def without_shuffle(self) -> Self:
        """Return this table configured for bulk writes without a shuffle, if the format supports it."""
        return self

    def require_whole_loads(self) -> None:
        """Raise if a rewrite now would break a stream's later recovery. A no-op for formats with atomic commits."""

    def give_up_loads(self) -> None:
        """Abandon the incomplete batches of interrupted streams that will not be resumed."""

    def fragmented(self) -> set[str | None]:
        """Return the partitions that may need compaction."""
        return self.partitions()

    def newer_than(self, derived: Self) -> set[str | None]:
        """Return partitions that may have changed since the matching partition of ``derived`` was written."""
        return self.partitions()

    def read_written_since(self, since: datetime) -> DataFrame:
        """Read all rows written since the given time. The result may also include older rows."""
        return self.read()

    @property
    def short_name(self) -> str:
        """The table name without its catalog and namespace."""
        return self.name.rpartition(".")[2]

    def read(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the table, optionally filtered to a date range if it is partitioned by day."""
        return self._scan().filter(self._in_days(days)).select(*self.columns)

    def read_partitions(self, partitions: Partitions) -> DataFrame:
        """Read the given partitions."""
        return (
            self._scan().filter(self._in_partitions(partitions)).select(*self.columns)
        )

    def read_newest(self, min_rows: int) -> DataFrame:
        """Read enough of the latest daily partitions to cover ``min_rows`` rows. The null partition sorts as oldest."""
        days = sorted(self.partitions(), key=day_order, reverse=True)
        lookback = _INITIAL_LOOKBACK_DAYS
        while (
            lookback < len(days)
            and len(self.read_partitions(days[:lookback]).select().take(min_rows))
            < min_rows
        ):
            lookback *= 2
        return self.read_partitions(days[:lookback])

    def partitions(self) -> set[str | None]:
        """Return the table's existing partitions."""
        return set(self.partitions_of(self.read()))

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values of ``df``. These are days or buckets, so the list is small."""
        values_df = df.select(self.partitioning.value().alias("value")).distinct()
        return [
            row.value for row in values_df.select(col("value").cast("string")).collect()
        ]

    def partition_sizes(self) -> DataFrame:
        """Return a DataFrame with the row ``count`` of each ``partition``."""
        return (
            self._scan()
            .groupBy(col(self.partitioning.column).alias("partition"))
            .count()
        )

    def row_counts(self) -> dict[str | None, int]:
        """Return the current row count of each non-empty partition."""
        return dict(
            self.partition_sizes()
            .select(col("partition").cast("string"), "count")
            .collect()
        )

    @abstractmethod
    def _overwrite(self, df: DataFrame) -> WriteResult:
        """Overwrite the partitions present in ``df``."""

    def _add_missing_columns(self) -> None:
        """Add missing declared columns to the catalog schema. Existing files are unchanged and read them as null."""
        existing = self.spark.table(self.name).columns
        if missing := {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in existing
        }:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(missing)})")

    def _scan(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _in_days(self, days: DayRange) -> Column:
        return days.holds_date(self.partitioning.column)

    def _in_partitions(self, partitions: Partitions) -> Column:
        column = col(self.partitioning.column)
        predicate = column.isin(
            [lit(name).cast(self.partitioning.data_type) for name in partitions if name]
        )
        return predicate | column.isNull() if None in partitions else predicate

    def _declared(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema."""
        return df.to(StructType.fromDDL(to_ddl(self.columns)))

    def _counted_write(
        self, df: DataFrame, write_fn: Callable[[DataFrame], None]
    ) -> WriteResult:
        """Call ``write_fn``, collecting the row count and partitions as observed metrics to avoid a second job."""
        observation = Observation()
        write_fn(df.observe(observation, *_write_metrics(self.partitioning)))
        metrics = observation.get
        return WriteResult(metrics["rows"], frozenset(metrics["partitions"]))


@reusable
def _write_metrics(partitioning: Partitioning) -> tuple[Column, Column]:
    # collect_set drops nulls, so wrap the value in a struct to preserve the null partition.
    values = collect_set(struct(partitioning.value().alias("value")))["value"]
    return count("*").alias("rows"), values.cast("array<string>").alias("partitions")
