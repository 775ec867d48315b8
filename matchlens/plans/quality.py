"""Completeness, consistency and freshness checks for the raw events table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    isnull,
    size,
    when,
    zeroifnull,
)

from matchlens.functions.columns import present, record, explode_structs
from matchlens.functions.rules import is_anomaly
from matchlens.functions.times import (
    LATENESS_SECONDS,
    lag_seconds,
    seconds_between,
    utc_day,
)
from matchlens.operators.joins import look_up
from matchlens.operators.ordered import OrderedGroups
from matchlens.operators.quantiles import histogram, percentile, with_cumulative_counts
from matchlens.schemas import REQUIRED_FIELDS, SESSION_KEYS, WIRE_SCHEMA
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import materialise

# Arrival time is recorded per ingestion batch, so events within this interval can arrive together without being late.
_MIN_CONCLUSIVE_SECONDS = 10


def row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    return {
        **{f"null_{name}": isnull(name) for name in REQUIRED_FIELDS},
        **{
            f"range_{name}": ~col(name).between(0, 1)
            for name in ("accuracy", "headshot_ratio")
        },
        **{
            f"negative_{name}": col(name) < 0
            for name in ("reaction_time_ms", "movement_speed")
        },
    }


def _with_received_date(events: DataFrame) -> DataFrame:
    return events.withColumn("received_date", utc_day("event_received"))


def check_quality(events: DataFrame) -> DataFrame:
    """Count the rows that fail each of ``row_checks`` or have a duplicate event ID, per received date."""
    dated_events = _with_received_date(events)
    checks = row_checks()
    daily_counts = dated_events.groupBy("received_date").agg(
        F.count("*").alias("rows"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    # Counting IDs that occur once takes one shuffle of few columns; all other rows with an ID are duplicates.
    unique_counts = (
        dated_events.filter(present("event_id"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"), F.min("received_date").alias("received_date")
        )
        .groupBy("received_date")
        .agg(count_if(col("copies") == 1).alias("unique_ids"))
    )
    failures = {name: col(name) for name in checks}
    failures["repeated_event_id"] = (
        col("rows") - col("null_event_id") - zeroifnull("unique_ids")
    )
    results = (
        record(check_name=name, total_rows=col("rows"), failed_rows=count)
        for name, count in failures.items()
    )
    return (
        daily_counts.join(unique_counts, "received_date", "left")
        .select("received_date", explode_structs(results))
        .withColumn("failed_share", col("failed_rows") / col("total_rows"))
    )


def find_conflicting_duplicates(events: DataFrame) -> DataFrame:
    """Find event IDs with conflicting duplicates and list the differing fields. Null vs. non-null is a conflict."""
    duplicate_ids = materialise(
        events.filter(present("event_id"))
        .groupBy("event_id")
        .count()
        .filter("count > 1")
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    conflicts = array_compact(
        array(
            *(
                when(has_conflict(name), name)
                for name in WIRE_SCHEMA
                if name != "event_id"
            )
        )
    )
    return (
        look_up(events, duplicate_ids, ["event_id"], "semi")
        .groupBy("event_id")
        .agg(
            F.min("player_id").alias("player_id"),
            F.count("*").alias("copies"),
            count_if(is_anomaly()).alias("anomalous_copies"),
            conflicts.alias("differing_fields"),
        )
        .filter(size("differing_fields") > 0)
    )


def profile_lag(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion lag in seconds, per received date and region."""
    keys = ["received_date", "region"]
    lag_histogram = histogram(
        _with_received_date(events).withColumn("lag", lag_seconds()), keys, "lag"
    )
    lag, frequency = col("value"), col("copies")
    return (
        with_cumulative_counts(lag_histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("events"),
            *(percentile(percent).alias(f"lag_p{percent}") for percent in (50, 95, 99)),
            F.max(lag).alias("lag_max"),
            F.sum(when(lag > LATENESS_SECONDS, frequency).otherwise(0)).alias(
                "late_events"
            ),
            F.sum(when(lag < -LATENESS_SECONDS, frequency).otherwise(0)).alias(
                "ahead_events"
            ),
        )
    )


def find_untimely_sessions(
    events: DataFrame, max_upload_delay_days: int = 30
) -> DataFrame:
    """Find sessions where most timestamped events fall outside the lateness threshold, with the likely ``cause``.

    Future timestamps indicate clock skew, as does a lag longer than any client buffers events. A constant lag
    also indicates skew, whereas events from a late bulk upload span less arrival time than event time.
    Sessions too short to tell the two apart, such as those with a single event, get the cause 'unknown'.
    """
    lag = lag_seconds()
    event_span, arrival_span = (
        seconds_between(F.min(name), F.max(name))
        for name in ("event_time", "event_received")
    )
    cause = (
        when(
            count_if(lag < -LATENESS_SECONDS) > count_if(lag > LATENESS_SECONDS),
            "clock_ahead",
        )
        .when(
            count_if(lag > max_upload_delay_days * 86_400) * 2
            > count_if(lag > LATENESS_SECONDS),
            "clock_behind",
        )
        .when(event_span <= _MIN_CONCLUSIVE_SECONDS, "unknown")
        .when(arrival_span * 2 > event_span, "clock_behind")
        .otherwise("late_upload")
    )
    return (
        events.filter(present(*SESSION_KEYS, "event_time"))
        .groupBy(*SESSION_KEYS)
        .agg(
            cause.alias("cause"),
            F.count("*").alias("events"),
            count_if(F.abs(lag) > LATENESS_SECONDS).alias("untimely_events"),
            count_if((F.abs(lag) > LATENESS_SECONDS) & is_anomaly()).alias(
                "untimely_anomalies"
            ),
            F.min(lag).alias("least_lag_seconds"),
            F.max(lag).alias("greatest_lag_seconds"),
        )
        .filter("untimely_events * 2 > events")
    )


def audit_watermarks(
    events: DataFrame, delays_minutes: Sequence[int] = (1, 5, 15, 60, 1440)
) -> DataFrame:
    """Count the events and anomalies that each watermark delay would have dropped, per received date.

    Rows with the same ``event_received`` form one batch. A batch's high-water mark is the maximum event time
    of all earlier batches, excluding timestamps further in the future than the lateness threshold.
    """
    timestamped = events.filter(present("event_time")).select(
        "event_received", "event_time", is_anomaly().alias("is_anomaly")
    )
    max_event_time = F.max(when(lag_seconds() >= -LATENESS_SECONDS, col("event_time")))
    batches = materialise(
        timestamped.groupBy("event_received").agg(max_event_time.alias("newest"))
    )
    high_water_marks = OrderedGroups.fit(
        batches, [], ["event_received"]
    ).earlier_maximum(batches, "mark", "newest")

    def count_dropped(delay: int) -> Column:
        is_dropped = seconds_between("event_time", "mark") > delay * 60
        return record(
            delay_minutes=delay,
            events=F.count("*"),
            dropped_events=count_if(is_dropped),
            dropped_anomalies=count_if(is_dropped & col("is_anomaly")),
        )

    return (
        _with_received_date(
            look_up(timestamped, high_water_marks.drop("newest"), ["event_received"])
        )
        .groupBy("received_date")
        .agg(explode_structs(map(count_dropped, delays_minutes)))
        .select(
            "delay_minutes",
            "received_date",
            "events",
            "dropped_events",
            "dropped_anomalies",
        )
    )


def raw_events_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events with null required fields, out-of-range values or duplicate IDs, per received date."""
    return check_quality(read_events(spark, data_dir))


def conflicting_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events retried with a different payload, where deduplication would discard conflicting versions."""
    return find_conflicting_duplicates(read_events(spark, data_dir))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag from the client to the raw table, per day and region."""
    return profile_lag(read_events(spark, data_dir))


def untimely_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late or clock-skewed sessions that the live monitors skip, and count the anomalies that raise no alert."""
    return find_untimely_sessions(read_events(spark, data_dir))


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss that watermark delays from one minute to one day would cause."""
    return audit_watermarks(read_events(spark, data_dir))
