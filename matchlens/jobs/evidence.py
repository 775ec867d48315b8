"""Evidence clips for moderators: all match events in a time window around a suspect's critical anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    sequence,
    session_window,
    size,
    sort_array,
    struct,
    unix_seconds,
)

from matchlens.functions.columns import is_true, present
from matchlens.functions.rules import DEFAULT_RULES
from matchlens.functions.times import ALL_DAYS, JSON_TIMESTAMP_OPTIONS, DayRange
from matchlens.operators.ranking import first_row_per_key
from matchlens.schemas import RAW_EVENTS_SCHEMA, to_ddl
from matchlens.session import session_settings
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import materialise
from matchlens.sources.lakehouse import Lakehouse

_CLIP_SCHEMA = {
    "match_id": "string",
    "suspect_id": "string",
    "clip_start": "timestamp",
    "clip_end": "timestamp",
    "critical_events": "bigint",
}
_DOCUMENT_SCHEMA = _CLIP_SCHEMA | {
    "events": f"array<struct<{to_ddl(RAW_EVENTS_SCHEMA)}>>"
}
_EVENT_KEY = ("match_id", "event_time", "event_id", "player_id")
# Merge session windows within each partition before the shuffle to limit skew from very active players.
_MERGE_LOCAL_SESSIONS_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def _is_critical() -> Column:
    return DEFAULT_RULES.severities[0].reached()


def find_clips(events: DataFrame, margin_seconds: int = 30) -> DataFrame:
    """Return the time windows around critical events per match and player, merging overlapping or adjacent ones."""
    margin = expr(f"INTERVAL {margin_seconds:d} SECONDS")
    clips = (
        events.filter(present(*_EVENT_KEY) & _is_critical())
        .select(*_EVENT_KEY)
        .distinct()
        .groupBy(
            "match_id",
            "player_id",
            session_window("event_time", f"{2 * margin_seconds} seconds"),
        )
        .agg(F.min("event_time") - margin, F.max("event_time") + margin, count("*"))
        .drop("session_window")
        .toDF(*_CLIP_SCHEMA)
    )
    with session_settings(events.sparkSession, {_MERGE_LOCAL_SESSIONS_SETTING: True}):
        return materialise(clips)


def build_clip_documents(events: DataFrame, clips: DataFrame) -> DataFrame:
    """Return each clip with its ``events`` sorted by time and deduplicated, preferring critical records.

    The range join is binned by match and minute to avoid a cross product of a long match's events and clips.
    """

    def to_minute(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / 60)

    binned_clips = clips.withColumn(
        "minute", explode(sequence(to_minute("clip_start"), to_minute("clip_end")))
    )
    joined = (
        events.filter(present(*_EVENT_KEY))
        .select(*RAW_EVENTS_SCHEMA, to_minute("event_time").alias("minute"))
        .join(binned_clips, ["match_id", "minute"])
        .filter("event_time BETWEEN clip_start AND clip_end")
    )
    deduped = first_row_per_key(
        joined,
        [*_CLIP_SCHEMA, *_EVENT_KEY[1:]],
        [~is_true(_is_critical()), *RAW_EVENTS_SCHEMA],
    )
    sorted_events = sort_array(
        collect_list(struct(*_EVENT_KEY[1:], struct(*RAW_EVENTS_SCHEMA).alias("event")))
    )
    return deduped.groupBy(*_CLIP_SCHEMA).agg(sorted_events["event"].alias("events"))


def export_evidence(lakehouse: Lakehouse, days: DayRange = ALL_DAYS) -> str:
    """Export the clips in ``days`` as JSON Lines, overwriting the previous export, and return the output path."""
    events = lakehouse.read_events(days)
    path = lakehouse.path("exports", "evidence_clips")
    writer = build_clip_documents(events, find_clips(events)).write.options(
        ignoreNullFields=False, **JSON_TIMESTAMP_OPTIONS
    )
    writer.json(path, mode="overwrite")
    return path


def read_evidence(spark: SparkSession, path: str) -> DataFrame:
    """Read exported clip documents from ``path``."""
    return (
        spark.read.schema(to_ddl(_DOCUMENT_SCHEMA))
        .options(mode="FAILFAST", **JSON_TIMESTAMP_OPTIONS)
        .json(path)
    )


def evidence_clip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clips around critical anomalies and return each with its player count and event IDs."""
    documents = read_evidence(
        spark, export_evidence(Lakehouse.scratch(spark, read_events(spark, data_dir)))
    )
    player_count = size(array_distinct("events.player_id")).cast("long")
    return documents.select(
        *_CLIP_SCHEMA,
        player_count.alias("players"),
        col("events.event_id").alias("event_ids"),
    )
