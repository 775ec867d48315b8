"""Streaming detection of likely victims of suspicious hits and of new activity by confirmed cheaters."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, floor, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from matchlens.functions.columns import present
from matchlens.functions.payload import decode_messages
from matchlens.functions.rules import DEFAULT_RULES, RuleBook, is_anomaly
from matchlens.plans.verdicts import get_confirmed_cheaters
from matchlens.schemas import BROKER_POSITION_COLUMNS, METRICS
from matchlens.sources.dataset import read_events, read_reviews
from matchlens.sources.folders import materialise
from matchlens.sources.tables import ByDayOf
from matchlens.sources.topics import input_topic
from matchlens.streaming.job import BY_BROKER_DAY, StreamJob, run_once, run_replay

_ACTION_COLUMNS = ("match_id", "team_id", "player_id", "event_id", "event_time")
_HIT_COLUMNS = ("suspect_id", "hit_event_id", "hit_time")
_DEATH_COLUMNS = ("victim_id", "death_event_id", "death_time")


def start_suspect_victims(
    events: DataFrame,
    job: StreamJob,
    rules: RuleBook = DEFAULT_RULES,
    within_seconds: int = 5,
) -> list[StreamingQuery]:
    """Join anomalous hits to opponent deaths in the next ``within_seconds`` and append to ``suspect_victims``.

    The stream-stream join is keyed on match and time bucket, so each hit is compared with only a few seconds
    of deaths, regardless of match length or event volume.
    """
    on_time_df, quarantine_query = job.timely("suspect_victims", events)

    def get_distinct_actions(condition: Column) -> DataFrame:
        return job.distinct(
            on_time_df.filter(present(*_ACTION_COLUMNS) & condition).select(
                *_ACTION_COLUMNS
            )
        )

    def time_bucket(time_col: str) -> Column:
        return floor(unix_seconds(time_col) / within_seconds)

    hits_df = (
        get_distinct_actions((col("damage_dealt") > 0) & is_anomaly(rules))
        .toDF("match_id", "team_id", *_HIT_COLUMNS)
        .withColumn(
            "slot", explode(array(time_bucket("hit_time"), time_bucket("hit_time") + 1))
        )
    )
    deaths_df = (
        get_distinct_actions(~col("is_alive"))
        .toDF("victim_match", "victim_team", *_DEATH_COLUMNS)
        .withColumn("death_slot", time_bucket("death_time"))
    )
    join_condition = expr(
        f"""match_id = victim_match AND slot = death_slot AND team_id != victim_team
        AND death_time >= hit_time AND death_time <= hit_time + INTERVAL {within_seconds:d} SECONDS"""
    )
    pairs_df = (
        hits_df.join(deaths_df, join_condition)
        .select("match_id", *_HIT_COLUMNS, *_DEATH_COLUMNS)
        # Duplicate events with different teams can still produce duplicate pairs. Clear the watermark
        # metadata on hit_time so that the deduplication state uses a single event-time column.
        .withMetadata("hit_time", {})
        .dropDuplicates()
    )
    return [
        job.log_to("silver", "suspect_victims", pairs_df, ByDayOf("hit_time")),
        quarantine_query,
    ]


def start_convicted_watch(
    messages: DataFrame,
    job: StreamJob,
    reviews: DataFrame,
    rules: RuleBook = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Append to ``convicted_activity`` the messages players sent after being confirmed as cheaters in ``reviews``."""
    activity_df = (
        decode_messages(messages, ("player_id", "event_id", "match_id", *METRICS))
        .withColumn("is_anomalous", is_anomaly(rules))
        .join(materialise(get_confirmed_cheaters(reviews)), "player_id")
        .filter("broker_time > convicted_at")
        .select(
            *BROKER_POSITION_COLUMNS,
            "player_id",
            "convicted_at",
            "event_id",
            "match_id",
            "is_anomalous",
        )
    )
    return [job.log_to("silver", "convicted_activity", activity_df, BY_BROKER_DAY)]


def stream_suspect_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely victims by pairing suspicious hits with opponent deaths in the next five seconds."""
    return run_replay(start_suspect_victims, read_events(spark, data_dir)).read_log(
        "silver", "suspect_victims"
    )


def stream_convicted_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's messages from confirmed cheaters who are playing again."""
    start_job = partial(start_convicted_watch, reviews=read_reviews(spark, data_dir))
    return run_once(start_job, input_topic(data_dir).stream(spark)).read_log(
        "silver", "convicted_activity"
    )
