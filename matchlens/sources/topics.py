"""Telemetry topic sources backed by Kafka or a Parquet dump. Both return the same message schema."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from matchlens.schemas import MESSAGES_SCHEMA, to_ddl
from matchlens.sources.dataset import input_path, stream_parquet

_KAFKA_COLUMNS = ("offset", "partition", "timestamp", "key", "value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Select the Kafka source columns and rename them to match ``MESSAGES_SCHEMA``."""
    return records.select(*_KAFKA_COLUMNS).toDF(*MESSAGES_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Reads start at ``start_at`` if set, otherwise at the earliest offset. They never start at "latest", because
    each sink of a job would resolve it at a different time, leaving their tables with different messages.
    The per-batch limit lets a job process a backlog incrementally instead of reading all retained messages at once.
    """

    servers: str
    topic: str = "raw.telemetry"
    start_at: datetime | None = None
    max_messages_per_batch: int | None = 10_000_000

    def options(self) -> dict[str, str]:
        """Return the Kafka source options. Offsets no longer available on the broker are skipped."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "failOnDataLoss": "false",
        }
        if self.start_at:
            options["startingTimestamp"] = str(int(self.start_at.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = "earliest"
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options for writing to the topic."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return self._load(spark, spark.readStream)

    def batch(self, spark: SparkSession) -> DataFrame:
        """Read the currently retained messages as a batch DataFrame."""
        return self._load(spark, spark.read)

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        # Split offset ranges evenly across tasks so that a skewed partition is not read by a single task.
        num_tasks = spark.sparkContext.defaultParallelism
        return from_kafka_records(
            reader.format("kafka")
            .options(minPartitions=num_tasks, **self.options())
            .load()
        )


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or by a directory that receives new files."""

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as files arrive. Files deleted before being read are skipped, like lost Kafka offsets."""
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return stream_parquet(
            spark, self.path, MESSAGES_SCHEMA, ignoreMissingFiles=True, **rate_limit
        )

    def batch(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return spark.read.schema(to_ddl(MESSAGES_SCHEMA)).parquet(self.path)


Topic = KafkaTopic | FileTopic


def input_topic(data_dir: str) -> FileTopic:
    """Return a source for the topic dump in the input dataset."""
    return FileTopic(input_path(data_dir, "telemetry_messages"))
