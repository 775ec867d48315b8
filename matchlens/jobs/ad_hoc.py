"""Ad-hoc SQL over stored tables and pending topic messages."""

from pyspark.sql import DataFrame, SparkSession

from matchlens.jobs.catalog import register_tables
from matchlens.operators.sieve import in_sieve, bloom_filter_sql
from matchlens.plans.topic import decode_topic
from matchlens.schemas import WIRE_SCHEMA
from matchlens.sources.dataset import read_events
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.topics import Topic, input_topic

# A Bloom filter of the topic's event IDs prunes stored rows before the shuffle; false positives match no message.
# Both lookup CTEs are aggregated to one row per join key first, so heavily duplicated events cause no join fan-out.
_RECONCILIATION_SQL = """
WITH sieve AS (
    {sieve}
), candidates AS (
    SELECT /*+ BROADCAST(sieve) */ {fields}, event_received
    FROM {raw_table} SEMI JOIN sieve ON {in_sieve}
    WHERE event_id IS NOT NULL
), copies AS (
    SELECT {fields}, count(*) AS stored_copies, min(event_received) AS first_received
    FROM candidates
    GROUP BY ALL
), ids AS (
    SELECT event_id, count(*) AS stored_copies, min(event_received) AS first_received
    FROM candidates
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, sent.event_id,
       CASE WHEN sent.event_id IS NULL THEN 'no_id'
            WHEN ids.event_id IS NULL THEN 'new'
            WHEN copies.event_id IS NOT NULL THEN 'stored'
            ELSE 'differs' END AS status,
       coalesce(ids.stored_copies, 0) AS stored_copies, ids.first_received
FROM telemetry_topic AS sent
LEFT JOIN copies ON {same_fields}
LEFT JOIN ids ON sent.event_id <=> ids.event_id
"""


def run_sql(
    lakehouse: Lakehouse, statement: str, topic: Topic | None = None
) -> DataFrame:
    """Run SQL against the stored tables, exposing the decoded ``topic``, if given, as ``telemetry_topic``."""
    register_tables(lakehouse)
    if topic:
        decode_topic(topic.batch(lakehouse.spark)).createOrReplaceTempView(
            "telemetry_topic"
        )
    return lakehouse.spark.sql(statement)


def reconcile_topic(lakehouse: Lakehouse, topic: Topic) -> DataFrame:
    """Reconcile topic messages against the raw events table.

    Each message gets a ``status``: 'no_id', 'new', 'stored' (exact match) or 'differs' (known ID, no exact match).
    """
    statement = _RECONCILIATION_SQL.format(
        raw_table=lakehouse.raw_events().name,
        sieve=bloom_filter_sql("telemetry_topic", "xxhash64(event_id)"),
        in_sieve=in_sieve("xxhash64(event_id)"),
        fields=", ".join(WIRE_SCHEMA),
        same_fields=" AND ".join(
            f"sent.{name} <=> copies.{name}" for name in WIRE_SCHEMA
        ),
    )
    return run_sql(lakehouse, statement, topic)


def topic_sql_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use ad-hoc SQL to find which pending messages are new, already stored or different from the stored event."""
    return reconcile_topic(
        Lakehouse.holding(read_events(spark, data_dir)), input_topic(data_dir)
    )
