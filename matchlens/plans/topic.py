"""Telemetry topic diagnostics: decoded messages, partition load, offset gaps and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    col,
    concat,
    count,
    current_timestamp,
    inline,
    lag,
    length,
    lit,
    reverse,
    size,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from matchlens.functions.columns import is_true, present, record
from matchlens.functions.payload import (
    decode_added_fields,
    decode_messages,
    describe_messages,
    decode_utf8,
)
from matchlens.functions.times import utc_day
from matchlens.operators.ordered import OrderedGroups
from matchlens.schemas import (
    BROKER_POSITION_COLUMNS,
    RAW_EVENTS_SCHEMA,
    WIRE_SCHEMA,
    Columns,
)
from matchlens.sources.topics import input_topic


def to_raw_events(
    messages: DataFrame, broker_clock: bool = False, added_fields: Columns | None = None
) -> DataFrame:
    """Decode a batch or stream of messages into raw table rows, including any ``added_fields``.

    ``event_received`` defaults to processing time. With ``broker_clock`` it is the broker timestamp, which does not
    depend on when the job processes the message.
    """
    received_at = col("broker_time") if broker_clock else current_timestamp()
    decoded = decode_added_fields(decode_messages(messages), added_fields or {})
    return decoded.withColumn("event_received", received_at).select(
        *RAW_EVENTS_SCHEMA, *(added_fields or ())
    )


def decode_topic(messages: DataFrame) -> DataFrame:
    """Return each message's broker position, key and decoded fields, and whether the key matches ``player_id``."""
    key = decode_utf8("msg_key")
    key_matches = is_true(key == col("player_id"))
    return decode_messages(messages).select(
        *BROKER_POSITION_COLUMNS,
        key.alias("player_key"),
        key_matches.alias("key_matches"),
        *WIRE_SCHEMA
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges within each partition, with the broker timestamps before and after each gap."""

    def build_gap_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "first_missing": lag("msg_offset").over(window) + 1,
            "time_before": lag("broker_time").over(window),
        }

    positions = messages.select(*BROKER_POSITION_COLUMNS)
    partitions = OrderedGroups.fit(positions, ["msg_partition"], ["msg_offset"])
    missing_count = col("msg_offset") - col("first_missing")
    return partitions.neighbours(
        positions, build_gap_columns, keep=missing_count > 0, before=1
    ).select(
        "msg_partition",
        "first_missing",
        (col("msg_offset") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        "time_before",
        col("broker_time").alias("time_after"),
    )


def measure_partition_load(messages: DataFrame) -> DataFrame:
    """Compute message count, payload bytes, distinct keys and the hottest key's share per day and partition."""
    keyed_message_count = when(present("msg_key"), col("messages"))
    return (
        messages.groupBy(
            utc_day("broker_time").alias("broker_date"), "msg_partition", "msg_key"
        )
        .agg(
            count("*").alias("messages"),
            F.sum(length("msg_value")).alias("value_bytes"),
        )
        .groupBy("broker_date", "msg_partition")
        .agg(
            F.sum("messages").alias("messages"),
            zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
            count("msg_key").alias("distinct_keys"),
            (F.max(keyed_message_count) / F.sum("messages")).alias("busiest_key_share"),
        )
    )


def count_wire_fields(messages: DataFrame) -> DataFrame:
    """Count how often each top-level field has each JSON type, or is absent, per client version.

    A release sends few distinct payload schemas, so messages are pre-aggregated by schema before fields are exploded.
    """
    declared_names = lit(list(WIRE_SCHEMA))
    field_names = col("field_names")

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return (
            array_position(reverse(field_names), field["field_name"])
            == size(field_names) - index
        )

    observed = zip_with(
        field_names,
        "json_kinds",
        lambda name, kind: record(field_name=name, json_kind=kind),
    )
    absent = transform(
        array_except(declared_names, field_names),
        lambda name: record(field_name=name, json_kind="absent"),
    )
    return (
        describe_messages(messages)
        .groupBy("client_version", "field_names", "json_kinds")
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
        .select("*", inline(concat(F.filter(observed, is_last_occurrence), absent)))
        .withColumn("is_declared", array_contains(declared_names, col("field_name")))
        .groupBy("client_version", "field_name", "json_kind", "is_declared")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def topic_batch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the whole topic, and register it as the temporary view ``telemetry_topic``."""
    decode_topic(input_topic(data_dir).batch(spark)).createOrReplaceTempView(
        "telemetry_topic"
    )
    return spark.sql("SELECT * FROM telemetry_topic")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges lost by the broker, which ingestion silently skips."""
    return find_offset_gaps(input_topic(data_dir).batch(spark))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load on each topic partition to identify skew and hot keys."""
    return measure_partition_load(input_topic(data_dir).batch(spark))


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed per client version to identify new fields, missing fields and type changes."""
    return count_wire_fields(input_topic(data_dir).batch(spark))
