"""Plain Parquet tables. There is no locking, so only one job may modify a table at a time."""

import json
import logging
import math
import random
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from itertools import batched
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    element_at,
    regexp_replace,
    split,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlens.schemas import to_ddl
from matchlens.session import session_settings, unsorted_partition_writes
from matchlens.sources.batches import BatchCommitLog, MicroBatch, start_foreach_batch
from matchlens.sources.folders import Folder, ScratchFolder
from matchlens.sources.tables import Partitions, Table, WriteResult

log = logging.getLogger(__name__)

_LAYOUT_PROPERTY = "matchlens.partitioning"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REPLACES = "_REPLACES"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
_SMALL_FILE_BYTES = 16 * 2**20
# Maximum ratio of a partition's actual file count to the ideal count for its size.
_SPARE_FILES = 4
# Limits the size of the query plan, which has one union branch per partition.
_PARTITIONS_PER_WRITE = 100
# Only the DataSource V2 Parquet reader can count rows from footers, and catalog tables never use it.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": True,
}


@dataclass(frozen=True)
class ParquetTable(Table):
    """A Parquet table with one directory per partition under its location."""

    shuffles: bool = True

    def without_shuffle(self) -> Self:
        """Return a copy for bulk writes that skips the shuffle, which is about twice the size of the output files.

        Appends then write one file per task and partition. Rewrites coalesce the staged files.
        """
        return replace(self, shuffles=False)

    def attach(self) -> Self:
        """Register the table in the catalog if it is missing, and recover any partitions at its location."""
        partitioning = self.partitioning
        if self.spark.catalog.tableExists(self.name):
            (table_property,) = self.spark.sql(
                f"SHOW TBLPROPERTIES {self.name} ('{_LAYOUT_PROPERTY}')"
            ).collect()
            if table_property.value != repr(partitioning):
                raise ValueError(
                    f"{self.name} exists, but is not partitioned {partitioning}"
                )
            self._add_missing_columns()
        else:
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_schema})
                USING parquet PARTITIONED BY ({partitioning.column}) LOCATION :location
                TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = :layout)""",
                args={"location": self.location, "layout": repr(partitioning)},
            )
        folder = Folder(self.spark, self.location)
        folder.make()
        if self._partitions_among(folder.names()) - self.partitions():
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def create(self) -> Self:
        """Attach the table and complete any interrupted rewrite."""
        self.attach()
        for name in Folder(self.spark, self._staging_root).names():
            staging_dir = Folder(self.spark, f"{self._staging_root}/{name}")
            if staging_dir.has(_STAGED) and not staging_dir.has(_PUBLISHED):
                partitions = (
                    json.loads(staging_dir.read(_REPLACES))
                    if staging_dir.has(_REPLACES)
                    else ()
                )
                replace(self, shuffles=True)._publish(staging_dir, partitions)
                log.warning(
                    "finished an interrupted rewrite of %s; %s can be removed",
                    self.name,
                    staging_dir.path,
                )
        return self

    def append(self, df: DataFrame, file_prefix: str = "part") -> WriteResult:
        """Append rows, writing files whose names start with ``file_prefix``."""
        options = {
            "mapreduce.output.basename": file_prefix,
            # With the default attempt ID, the commit would also pick up files left behind by a crashed write.
            "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
                1, 2**31
            ),
        }
        return self._write(df, "append", options)

    def start_appending(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query that calls ``append_batch`` for each micro-batch."""
        return start_foreach_batch(writer, self.append_batch)

    def append_batch(self, batch: MicroBatch) -> WriteResult:
        """Append a micro-batch exactly once, even if an earlier attempt wrote some or all of its files.

        The commit log identifies completed batches. File names start with the load ID, so the rows of a
        partially written batch can be located from the file listing.
        """
        df, commit_log = batch.rows, self._loads
        if batch.may_be_replay and commit_log.is_whole(batch):
            return WriteResult()
        if batch.may_be_replay and batch.stream in commit_log.unfinished():
            existing_df = self._scan().filter(
                col("_metadata.file_name").startswith(f"{batch.load_id}-")
            )
            if not existing_df.isEmpty():
                df = self._declared(df).exceptAll(self._declared(existing_df))
        with commit_log.storing(batch):
            return self.append(df, batch.load_id)

    def require_whole_loads(self) -> None:
        """Raise if a batch is partially written, since its replay could not identify its rows after maintenance."""
        if self._loads.unfinished():
            raise RuntimeError(
                f"a batch of {self.name} is unfinished; let ingestion run once to its end first"
            )

    def give_up_loads(self) -> None:
        """Abandon incomplete batches, keeping any rows they have already written."""
        self._loads.give_up()

    def fragmented(self) -> set[str | None]:
        """Return partitions with small files from multiple writes, or with too many files. Reads metadata only."""
        write_id = regexp_replace("name", r"-\d{5,}(-[0-9a-f-]{36})[.-]c\d+\..*", "$1")
        has_small = (
            count_distinct(when(col("length") < _SMALL_FILE_BYTES, write_id)) > 1
        )
        has_excess = count("*") > _SPARE_FILES * ceil(
            F.sum("length") / self._file_bytes
        )
        fragmented_df = (
            self._files()
            .groupBy("folder")
            .agg((has_small | has_excess).alias("crowded"))
            .filter("crowded")
        )
        return self._partitions_among(row.folder for row in fragmented_df.collect())

    def newer_than(self, derived: Self) -> set[str | None]:
        """Return partitions modified since the matching partition of ``derived`` was written. Reads metadata only."""
        if not derived.partitions():
            return self.partitions()
        cutoffs = derived._last_writes()
        return {
            partition
            for partition, mtime in self._last_writes().items()
            if mtime >= cutoffs.get(partition, 0)
        }

    def read_written_since(self, since: datetime) -> DataFrame:
        """Read the files written since the given time, allowing one hour for storage clock skew."""
        is_recent = col("_metadata.file_modification_time") >= since - timedelta(
            hours=1
        )
        return self._scan().filter(is_recent).select(*self.columns)

    def clear(self, partitions: Partitions) -> None:
        """Truncate and drop the partitions. Dropping alone would leave their files behind."""
        nulls = ", ".join(
            "NULL" for name in self.columns if name != self.partitioning.column
        )
        for partition in set(partitions) & self.partitions():
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {self._clause(partition)} SELECT {nulls} WHERE false"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._clause(partition)}"
            )

    def partitions(self) -> set[str | None]:
        """Return the partitions registered in the catalog. Reads metadata only."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return self._partitions_among(row.partition for row in partition_rows)

    def row_counts(self) -> dict[str | None, int]:
        """Return the current row count of each partition. Reads Parquet footers only."""
        column = col(self.partitioning.column)
        with session_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            counts_df = (
                self.spark.read.schema(self._stored_schema)
                .parquet(self.location)
                .groupBy(column)
                .count()
            )
            return dict(
                counts_df.filter("count > 0")
                .select(column.cast("string"), "count")
                .collect()
            )

    def rewrite(self, df: DataFrame, partitions: Partitions) -> WriteResult:
        """Like ``replace``, but for rows derived from the ``partitions`` being replaced.

        Spark overwrites a partition by deleting the old directory before moving the new one in. The rows are
        therefore staged next to the table first, so that ``create`` can recover them after an interruption.
        The partition list is staged too, since recovery must also clear partitions with no remaining rows.
        """
        if not partitions:
            return WriteResult()
        if not self.partitions():
            return self.replace(df)
        staging_dir = ScratchFolder(self.spark, self._staging_root)
        if self.shuffles:
            self._declared(df).write.parquet(staging_dir.path)
        else:
            with unsorted_partition_writes(df.sparkSession):
                self._with_partition(df).write.partitionBy(
                    self.partitioning.column
                ).parquet(staging_dir.path)
        staging_dir.write(_REPLACES, json.dumps(list(partitions)).encode())
        staging_dir.mark(_STAGED)
        result = self._publish(staging_dir, partitions)
        staging_dir.discard()
        return result

    @property
    def _loads(self) -> BatchCommitLog:
        return BatchCommitLog(Folder(self.spark, f"{self.location}/_loads"))

    @property
    def _stored_schema(self) -> str:
        return to_ddl(
            self.columns | {self.partitioning.column: self.partitioning.data_type}
        )

    @property
    def _file_bytes(self) -> int:
        size = self.spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        return self.spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            size
        )

    def _files(self) -> DataFrame:
        """List each data file's ``folder``, ``name``, ``length`` and ``modificationTime`` without reading it."""
        df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.location)
        )
        parts = split("path", "/")
        return df.withColumns(
            {"folder": element_at(parts, -2), "name": element_at(parts, -1)}
        ).drop("content")

    def _last_writes(self) -> dict[str | None, int]:
        latest_mtimes = (
            self._files()
            .groupBy("folder")
            .agg(unix_micros(F.max("modificationTime")))
            .collect()
        )
        return {
            partition: mtime
            for folder, mtime in latest_mtimes
            for partition in self._partitions_among([folder])
        }

    @property
    def _staging_root(self) -> str:
        return f"{self.location}.rewrites"

    def _publish(self, staging_dir: Folder, partitions: Partitions = ()) -> WriteResult:
        if self.shuffles:
            result = self.replace(
                self.spark.read.schema(self._stored_schema).parquet(staging_dir.path),
                partitions,
            )
        else:
            result = self._replace_by_merging(staging_dir, partitions)
        staging_dir.mark(_PUBLISHED)
        return result

    def _replace_by_merging(
        self, staging_dir: Folder, partitions: Partitions
    ) -> WriteResult:
        """Like ``replace``, but read partitioned staging data and coalesce each partition to the target file size."""

        def read_coalesced(name: str) -> DataFrame:
            folder = Folder(self.spark, f"{staging_dir.path}/{name}")
            df = (
                self.spark.read.schema(self._stored_schema)
                .option("basePath", staging_dir.path)
                .parquet(folder.path)
            )
            return df.coalesce(math.ceil(folder.size() / self._file_bytes))

        folders = [
            name for name in staging_dir.names() if self._partitions_among([name])
        ]
        result = WriteResult()
        for chunk in batched(folders, _PARTITIONS_PER_WRITE):
            chunk_result = self.replace(
                reduce(DataFrame.union, map(read_coalesced, chunk))
            )
            result = WriteResult(
                result.rows + chunk_result.rows,
                result.partitions | chunk_result.partitions,
            )
        self.clear(set(partitions) - result.partitions)
        return result

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return self._declared(df).withColumn(
            self.partitioning.column, self.partitioning.value()
        )

    def _overwrite(self, df: DataFrame) -> WriteResult:
        return self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def _write(
        self, df: DataFrame, mode: str, options: dict[str, object]
    ) -> WriteResult:
        column = self.partitioning.column

        def save(observed_df: DataFrame) -> None:
            observed_df.write.mode(mode).options(**options).partitionBy(column).parquet(
                self.location
            )

        if self.shuffles:
            # Rebalancing merges small partitions and splits large ones, producing fewer, evenly sized files.
            result = self._counted_write(
                self._with_partition(df).hint("rebalance", column), save
            )
        else:
            with unsorted_partition_writes(df.sparkSession):
                result = self._counted_write(self._with_partition(df), save)
        if result.partitions:
            clauses = " ".join(map(self._clause, result.partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        return result

    def _partitions_among(self, folders: Iterable[str]) -> set[str | None]:
        prefix = f"{self.partitioning.column}="
        values = (
            name.removeprefix(prefix) for name in folders if name.startswith(prefix)
        )
        return {None if value == _NULL_PARTITION else value for value in values}

    def _clause(self, partition: str | None) -> str:
        return f"PARTITION ({self.partitioning.column} = {'NULL' if partition is None else repr(partition)})"
