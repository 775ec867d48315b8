"""Apache Iceberg tables. Requires the Iceberg Spark runtime on the classpath and a configured catalog.

Every write is an atomic commit, so rewrites and replayed micro-batches need no special handling.
"""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlens.functions.times import DayRange, is_on_days
from matchlens.schemas import to_ddl
from matchlens.sources.tables import ByDayOf, Partitions, Table, WriteResult


class IcebergTable(Table):
    """An Iceberg table. ``ByDayOf`` uses hidden partitioning, so other engines can prune on the timestamp alone."""

    @property
    def definition(self) -> str:
        """The ``CREATE TABLE`` statement, with ``location`` as a named parameter."""
        spec = self.partitioning
        columns = (
            self.columns
            if self._is_hidden
            else self.columns | {spec.column: spec.data_type}
        )
        partition_expr = f"days({spec.timestamp})" if self._is_hidden else spec.column
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns)}) "
            f"USING iceberg PARTITIONED BY ({partition_expr}) LOCATION :location"
        )

    def attach(self) -> Self:
        """Create the table if it does not exist, and add any missing columns."""
        self.spark.sql(self.definition, args={"location": self.location})
        self._add_missing_columns()
        return self

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows to the table."""
        return self._counted_write(
            self._stored(df), lambda output: output.writeTo(self.name).append()
        )

    def start_appending(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the native Iceberg sink, using fanout writes (one open file per partition) to skip per-batch sorts."""
        return (
            writer.format("iceberg").option("fanout-enabled", True).toTable(self.name)
        )

    def clear(self, partitions: Partitions) -> None:
        """Delete all rows in the given partitions."""
        self._stored(self.read().limit(0)).writeTo(self.name).overwrite(
            self._in_partitions(partitions)
        )

    def _overwrite(self, df: DataFrame) -> WriteResult:
        return self._counted_write(
            self._stored(df),
            lambda output: output.writeTo(self.name).overwritePartitions(),
        )

    @property
    def _is_hidden(self) -> bool:
        return isinstance(self.partitioning, ByDayOf)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partitioning.column, self.partitioning.value())

    def _stored(self, df: DataFrame) -> DataFrame:
        return (
            self._declared(df)
            if self._is_hidden
            else self._with_partition(self._declared(df))
        )

    def _scan(self) -> DataFrame:
        return (
            self._with_partition(super()._scan())
            if self._is_hidden
            else super()._scan()
        )

    def _in_days(self, days: DayRange) -> Column:
        return (
            days.holds_time(self.partitioning.timestamp)
            if self._is_hidden
            else super()._in_days(days)
        )

    def _in_partitions(self, partitions: Partitions) -> Column:
        if not self._is_hidden:
            return super()._in_partitions(partitions)
        return is_on_days(self.partitioning.timestamp, partitions)
