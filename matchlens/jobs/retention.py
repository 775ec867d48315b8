"""Archive expired raw events, retaining the matches of confirmed cheaters as evidence.

Ingestion must be stopped while this job runs. Each run first writes a manifest of its cutoff and holds, so the next
run can resume an interrupted move with the same rows, even if the current time or a verdict has changed.
"""

import logging
import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, when

from matchlens.functions.columns import present
from matchlens.functions.times import utc_day, utc_now
from matchlens.operators.joins import broadcast_if_small
from matchlens.plans.verdicts import session_verdicts
from matchlens.schemas import SESSION_KEYS
from matchlens.sources.batches import MicroBatch
from matchlens.sources.dataset import read_events, read_reviews
from matchlens.sources.folders import Folder
from matchlens.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

_CUTOFF = "_CUTOFF"
_DECIDED = "_DECIDED"
_ARCHIVED = "_ARCHIVED"
_DONE = "_DONE"


def expire_events(
    lakehouse: Lakehouse, reviews: DataFrame, days: int, now: datetime | None = None
) -> int:
    """Archive events received more than ``days`` before ``now`` and return the number archived.

    Sessions with a cheating verdict are exempt, as are all events in the matches they took part in.
    Partitions with no expired events are not rewritten.
    """
    spark = lakehouse.spark
    raw = lakehouse.raw_events().create()
    raw.require_whole_loads()
    runs_path = lakehouse.path("_retention", raw.short_name)
    for run_id in Folder(spark, runs_path).names():
        previous_manifest = Folder(spark, f"{runs_path}/{run_id}")
        if previous_manifest.has(_DECIDED) and not previous_manifest.has(_DONE):
            log.warning("finishing the interrupted move in %s", previous_manifest.path)
            _archive_events(lakehouse, previous_manifest)

    manifest = Folder(spark, f"{runs_path}/{uuid.uuid4().hex}")
    session_verdicts(reviews).filter("is_cheater").select(*SESSION_KEYS).write.parquet(
        f"{manifest.path}/sessions"
    )
    cheater_events = raw.read().join(
        broadcast_if_small(spark.read.parquet(f"{manifest.path}/sessions")),
        SESSION_KEYS,
        "semi",
    )
    cheater_events.filter(present("match_id")).select(
        "match_id"
    ).distinct().write.parquet(f"{manifest.path}/matches")
    manifest.write(
        _CUTOFF, ((now or utc_now()) - timedelta(days=days)).isoformat().encode()
    )
    manifest.mark(_DECIDED)
    return _archive_events(lakehouse, manifest)


def _archive_events(lakehouse: Lakehouse, manifest: Folder) -> int:
    raw = lakehouse.raw_events()
    archive = lakehouse.archived_events().create()
    is_before_cutoff = col("event_received") < datetime.fromisoformat(
        manifest.read(_CUTOFF).decode()
    )

    def flag_expired(events: DataFrame) -> DataFrame:
        for name in ("sessions", "matches"):
            exempt_keys = lakehouse.spark.read.parquet(f"{manifest.path}/{name}")
            events = events.join(
                broadcast_if_small(exempt_keys.withColumn(f"_in_{name}", lit(True))),
                exempt_keys.columns,
                "left",
            )
        return events.withColumn(
            "_is_expired",
            is_before_cutoff & isnull("_in_sessions") & isnull("_in_matches"),
        )

    affected_days = raw.partitions_of(flag_expired(raw.read()).filter("_is_expired"))
    archived_count = 0
    if affected_days:
        events = flag_expired(raw.read_partitions(affected_days))
        if not manifest.has(_ARCHIVED):
            run_id = manifest.path.rpartition("/")[2]
            archived_count = archive.append_batch(
                MicroBatch(events.filter("_is_expired"), run_id, 0, may_be_replay=True)
            ).rows
            manifest.mark(_ARCHIVED)
        raw.rewrite(events.filter("NOT _is_expired"), affected_days)
    manifest.mark(_DONE)
    log.info(
        "moved %d rows of %d days from %s to %s",
        archived_count,
        len(affected_days),
        raw.name,
        archive.name,
    )
    return archived_count


def raw_events_retention(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    now: datetime = datetime(2025, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Apply the retention policy and count, per day, the events that are recent, held as evidence, or archived."""
    lakehouse = Lakehouse.holding(read_events(spark, data_dir))
    expire_events(lakehouse, read_reviews(spark, data_dir), days, now)
    retention_status = when(
        col("event_received") < now - timedelta(days=days), "held"
    ).otherwise("recent")
    return (
        lakehouse.raw_events()
        .read()
        .select("event_time", retention_status.alias("fate"))
        .union(lakehouse.archived_events().read().select("event_time", lit("archived")))
        .groupBy(utc_day("event_time").alias("event_date"))
        .agg(
            *(
                count_if(col("fate") == status).alias(f"{status}_rows")
                for status in ("recent", "held", "archived")
            )
        )
    )
