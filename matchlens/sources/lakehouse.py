"""Lakehouse layout: a bronze namespace for ingested data and a silver namespace for derived data."""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchlens import schemas
from matchlens.functions.times import ALL_DAYS, DayRange, is_on_days
from matchlens.sources.fields import AddedFields
from matchlens.sources.folders import Folder, new_scratch_path
from matchlens.sources.iceberg import IcebergTable
from matchlens.sources.parquet import ParquetTable
from matchlens.sources.tables import (
    ByDate,
    ByDayOf,
    ByPlayer,
    Partitioning,
    Partitions,
    Table,
)

LAYERS = ("bronze", "silver")

# Columns used only for partitioning.
HELPER_COLUMNS = ("event_date", "received_date", "player_bucket")


@dataclass(frozen=True)
class Lakehouse:
    """A collection of tables under one ``root`` directory.

    Attributes:
        prefix: Namespace prefix that lets several lakehouses share a catalog.
        iceberg_catalog: Iceberg catalog for the tables. If unset, they are stored as plain Parquet.
        raw_table, anomaly_table, feature_table: Names of the three core tables.
        player_buckets: Bucket count for tables keyed by player. Must not change once those tables exist.
        events: Optional events that jobs read instead of the raw table, such as an export of it.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    iceberg_catalog: str | None = None
    raw_table: str = "raw_events"
    anomaly_table: str = "anomaly_events"
    feature_table: str = "player_features_daily"
    player_buckets: int = 64
    events: DataFrame | None = None

    def __post_init__(self) -> None:
        for name in (
            self.prefix,
            self.iceberg_catalog or "",
            self.raw_table,
            self.anomaly_table,
            self.feature_table,
        ):
            if not re.fullmatch(r"[a-z0-9_]*", name):
                raise ValueError(
                    f"a name in the catalog may hold only a-z, 0-9 and _, unlike {name!r}"
                )

    @classmethod
    def scratch(
        cls, spark: SparkSession, events: DataFrame | None = None
    ) -> "Lakehouse":
        """Create an empty lakehouse for one run. Its bulk loads touch every player, so a few buckets are enough."""
        prefix = f"run_{uuid.uuid4().hex[:12]}_"
        return cls(
            spark,
            new_scratch_path(spark, "lakehouse"),
            prefix,
            player_buckets=4,
            events=events,
        )

    @classmethod
    def holding(cls, events: DataFrame) -> "Lakehouse":
        """Create a scratch lakehouse and load ``events`` into its raw table."""
        lakehouse = cls.scratch(events.sparkSession)
        lakehouse.raw_events().create().without_shuffle().append(events)
        return lakehouse

    @cached_property
    def _absolute_root(self) -> str:
        """The root as an absolute path.

        The catalog resolves relative paths against its warehouse, while writes use the working directory.
        """
        return (
            self.root
            if self.root.startswith("/")
            else Folder(self.spark, self.root).absolute()
        )

    def path(self, *parts: str) -> str:
        """Return an absolute path under the root."""
        return "/".join([self._absolute_root.rstrip("/"), *parts])

    def namespace(self, layer: str) -> str:
        """Create the layer's namespace if it does not exist, and return its name."""
        name = ".".join(filter(None, [self.iceberg_catalog, self.prefix + layer]))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION :path",
            args={"path": self.path(layer)},
        )
        return name

    def table(
        self,
        layer: str,
        name: str,
        columns: schemas.Columns,
        partitioning: Partitioning,
    ) -> Table:
        """Return a handle to a table in this lakehouse. Call ``create`` or ``attach`` on it before use."""
        table_cls = IcebergTable if self.iceberg_catalog else ParquetTable
        return table_cls(
            self.spark,
            f"{self.namespace(layer)}.{name}",
            self.path(layer, name),
            columns,
            partitioning,
        )

    def by_player(self) -> ByPlayer:
        """Return the partitioning for tables whose rows are looked up and replaced by player."""
        return ByPlayer(self.player_buckets)

    def raw_events(self) -> Table:
        """Return the bronze table of all decoded messages."""
        columns = schemas.RAW_EVENTS_SCHEMA | self.added_fields().read()
        return self.table("bronze", self.raw_table, columns, ByDayOf("event_time"))

    def archived_events(self) -> Table:
        """Return the archive table for events that have expired from the raw table."""
        raw_table = self.raw_events()
        return self.table(
            "bronze",
            f"{self.raw_table}_archive",
            raw_table.columns,
            raw_table.partitioning,
        )

    def added_fields(self) -> AddedFields:
        """Return the registry of wire fields added to the raw table's original schema."""
        return AddedFields(
            Folder(self.spark, self.path("bronze", self.raw_table, "_added_fields"))
        )

    def anomaly_events(self) -> Table:
        """Return the silver table of classified rule violations."""
        return self.table(
            "silver",
            self.anomaly_table,
            schemas.ANOMALY_EVENTS_SCHEMA,
            ByDayOf("event_time"),
        )

    def player_features(self) -> Table:
        """Return the silver feature table, with one row per player and day."""
        return self.table(
            "silver",
            self.feature_table,
            schemas.PLAYER_FEATURES_SCHEMA,
            ByDate("feature_date"),
        )

    def core_tables(self) -> tuple[Table, Table, Table]:
        """Return the raw, anomaly and feature tables."""
        return self.raw_events(), self.anomaly_events(), self.player_features()

    def read_events(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the events in a date range."""
        if self.events is None:
            return self.raw_events().attach().read(days)
        return self.events.filter(days.holds_time("event_time"))

    def read_event_days(self, days: Partitions) -> DataFrame:
        """Read the events for specific dates, which may be years apart because of clock skew."""
        if self.events is None:
            return self.raw_events().attach().read_partitions(days)
        return self.events.filter(is_on_days("event_time", days))
