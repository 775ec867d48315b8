"""Session- and match-level analyses for cheat investigations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    min_by,
    rank,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from matchlens.functions.columns import (
    present,
    record,
    stack_columns,
    sum_of,
    explode_structs,
)
from matchlens.functions.rules import is_anomaly
from matchlens.functions.times import is_timely, seconds_between
from matchlens.operators.ordered import PRECEDING_FRAME, OrderedGroups
from matchlens.operators.quantiles import column_medians
from matchlens.plans.features import with_feature_date
from matchlens.schemas import METRICS, PLAYER_DAY_KEYS, SESSION_KEYS
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import materialise

_COUNTER_COLUMNS = ("kills", "deaths")
_POSITION_COLUMNS = ("position_x", "position_y", "position_z")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return the events with non-null session keys."""
    return events.filter(present(*SESSION_KEYS))


def session_profiles(events: DataFrame) -> DataFrame:
    """Compute the exact median of each metric per session, dropping sessions that lack any metric."""
    return column_medians(
        filter_session_events(events).select(*SESSION_KEYS, *METRICS),
        SESSION_KEYS,
        METRICS,
    ).filter(present(*METRICS))


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, combat totals, most used weapon and anomaly rate."""
    session_events = filter_session_events(events)
    totals = session_events.groupBy(*SESSION_KEYS).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("events"),
        count_distinct("match_id").alias("matches"),
        *(F.max(counter).alias(counter) for counter in _COUNTER_COLUMNS),
        avg("accuracy").alias("avg_accuracy"),
        count_if(is_anomaly()).alias("anomalies"),
    )
    main_weapons = (
        session_events.filter(present("weapon_id"))
        .groupBy(*SESSION_KEYS, "weapon_id")
        .count()
        .groupBy(*SESSION_KEYS)
        .agg(
            min_by("weapon_id", struct(-col("count"), "weapon_id")).alias("main_weapon")
        )
    )
    return (
        totals.join(main_weapons, SESSION_KEYS, "left")
        .select(*totals.drop("anomalies").columns, "main_weapon", "anomalies")
        .withColumn("anomaly_share", col("anomalies") / col("events"))
    )


def assess_matches(events: DataFrame, min_anomalies: int = 3) -> DataFrame:
    """Compute suspect seats, their damage and opposing suspects per match and team. A seat is a session in a team."""
    team_keys = ["match_id", "team_id"]
    match_window = Window.partitionBy("match_id")
    return (
        events.filter(present(*team_keys, *SESSION_KEYS))
        .groupBy(*team_keys, *SESSION_KEYS)
        .agg(
            zeroifnull(F.sum("damage_dealt")).alias("damage"),
            (count_if(is_anomaly()) >= min_anomalies).alias("is_suspect"),
        )
        .groupBy(*team_keys)
        .agg(
            count("*").alias("seats"),
            count_if("is_suspect").alias("suspect_seats"),
            F.sum("damage").alias("damage"),
            F.sum(when(col("is_suspect"), col("damage")).otherwise(0)).alias(
                "suspect_damage"
            ),
        )
        .withColumn(
            "opposing_suspects",
            F.sum("suspect_seats").over(match_window) - col("suspect_seats"),
        )
        .withColumn("damage_rank", rank().over(match_window.orderBy(desc("damage"))))
    )


def find_impossible_moves(
    events: DataFrame, max_speed: float = 15.0, min_seconds: float = 1.0
) -> DataFrame:
    """Find moves between a player's consecutive positions in a match whose implied speed exceeds ``max_speed``.

    Moves after a death are ignored as respawns. Moves shorter than ``min_seconds`` are ignored as too noisy.
    """
    track_keys = [*SESSION_KEYS, "match_id"]
    point_columns = ["event_time", "event_id", *_POSITION_COLUMNS]
    positions = events.filter(present(*track_keys, *point_columns)).select(
        *track_keys, *point_columns, "is_alive", "movement_speed"
    )
    tracks = OrderedGroups.fit(positions, track_keys, point_columns)
    points = (
        tracks.gather(positions)
        .groupBy(*tracks.task_keys, *point_columns)
        .agg(
            (count_if(~col("is_alive")) > 0).alias("died"),
            F.max("movement_speed").alias("reported_speed"),
        )
    )

    def build_move_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "respawned": lag("died").over(window),
            "seconds": seconds_between(lag("event_time").over(window), "event_time"),
            "distance": sqrt(
                sum_of(
                    (col(axis) - lag(axis).over(window)) ** 2
                    for axis in _POSITION_COLUMNS
                )
            ),
        }

    speed = try_divide("distance", "seconds")
    is_impossible = (
        ~col("respawned") & (col("seconds") >= min_seconds) & (speed > max_speed)
    )
    return tracks.neighbours(
        points, build_move_columns, keep=is_impossible, before=1
    ).select(
        *track_keys,
        "event_time",
        "event_id",
        "seconds",
        "distance",
        speed.alias("implied_speed"),
        "reported_speed",
    )


def find_counter_regressions(events: DataFrame) -> DataFrame:
    """Find timestamps where a session's cumulative kill or death counter drops below its previous value."""
    session_events = events.filter(present(*SESSION_KEYS, "event_time")).select(
        *SESSION_KEYS, "event_time", *_COUNTER_COLUMNS
    )
    sessions = OrderedGroups.fit(session_events, SESSION_KEYS, ["event_time"])
    group_keys = [*sessions.task_keys, "event_time"]
    counter_values = (
        sessions.gather(session_events)
        .groupBy(*group_keys)
        .agg(*(F.max(counter).alias(counter) for counter in _COUNTER_COLUMNS))
        .select(
            *group_keys,
            stack_columns(
                {counter: col(counter) for counter in _COUNTER_COLUMNS},
                "counter",
                "new_value",
            ),
        )
        .filter(present("new_value"))
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_time": lag("event_time").over(window),
            "previous_value": lag("new_value").over(window),
        }

    has_decreased = col("new_value") < col("previous_value")
    regressions = sessions.refine(["counter"]).neighbours(
        counter_values, build_lag_columns, keep=has_decreased, before=1
    )
    return regressions.select(
        *SESSION_KEYS,
        "counter",
        "event_time",
        "previous_time",
        "previous_value",
        "new_value",
    )


def count_daily_combat(events: DataFrame) -> DataFrame:
    """Count kills and deaths per player and day from each session's counter increase over its earlier days."""
    # There is one row per session and day here, so the number of days bounds the window partition size.
    prior_days_window = (
        Window.partitionBy(*SESSION_KEYS)
        .orderBy("feature_date")
        .rowsBetween(*PRECEDING_FRAME)
    )

    def compute_delta(counter: str) -> Column:
        return greatest(
            col(counter) - zeroifnull(F.max(counter).over(prior_days_window)), lit(0)
        )

    return (
        with_feature_date(filter_session_events(events))
        .groupBy("feature_date", *SESSION_KEYS)
        .agg(
            *(
                F.max(counter).cast("long").alias(counter)
                for counter in _COUNTER_COLUMNS
            )
        )
        .withColumns({counter: compute_delta(counter) for counter in _COUNTER_COLUMNS})
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            count("*").alias("sessions"),
            *(F.sum(counter).alias(counter) for counter in _COUNTER_COLUMNS),
        )
        .withColumn("kd_ratio", col("kills") / (col("deaths") + 1))
    )


def find_streaks(events: DataFrame, min_length: int = 5) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive anomalous events, numbered within each session."""
    sort_keys = ["event_time", "event_id"]
    session_events = events.filter(present(*SESSION_KEYS, *sort_keys)).select(
        *SESSION_KEYS, *sort_keys, is_anomaly().alias("is_anomaly")
    )
    sessions = OrderedGroups.fit(session_events, SESSION_KEYS, sort_keys)
    grouped_events = sessions.gather(session_events).groupBy(
        *sessions.task_keys, *sort_keys
    )
    deduplicated = grouped_events.agg(bool_or("is_anomaly").alias("is_anomaly"))
    # Gaps and islands: events in the same streak share the same running count of non-anomalous events.
    streaks = materialise(
        sessions.running_sums(
            deduplicated, {"ordinary_before": (~col("is_anomaly")).cast("int")}
        )
        .filter("is_anomaly")
        .groupBy(*SESSION_KEYS, "ordinary_before")
        .agg(
            F.min(struct(*sort_keys)).alias("opening"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("events"),
        )
        .filter(col("events") >= min_length)
        .select(*SESSION_KEYS, "opening.*", "ended_at", "events")
    )
    return sessions.running_sums(streaks, {"streak_no": lit(1)}).select(
        *SESSION_KEYS,
        col("streak_no").cast("int"),
        col("event_time").alias("started_at"),
        "ended_at",
        "events",
    )


def find_overlapping_sessions(events: DataFrame) -> DataFrame:
    """Find sessions that overlap another session of the same player, using only on-time events.

    A sweep line avoids a self-join. The sessions overlapping a given session are those started by its end, minus
    those that ended before its start. Both numbers are running counts over the player's timeline.
    """
    intervals = materialise(
        filter_session_events(events)
        .filter(is_timely())
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
        )
    )
    # Order for equal timestamps: count all starts, then read the counts, then count the ends.
    start_step, read_step, end_step = range(3)
    time_columns = {
        start_step: "started_at",
        read_step: "started_at",
        end_step: "ended_at",
    }
    steps = intervals.select(
        "*",
        explode_structs(
            record(time=col(name), step=step) for step, name in time_columns.items()
        ),
    )
    running_counts = OrderedGroups.fit(
        steps, ["player_id"], ["time", "step", "session_id"]
    ).running_sums(
        steps,
        {
            "begun": (col("step") == start_step).cast("int"),
            "finished": (col("step") == end_step).cast("int"),
        },
    )

    def get_count_at(step: int, name: str) -> Column:
        return F.max(when(col("step") == step, col(name)))

    return (
        running_counts.groupBy(*intervals.columns)
        .agg(
            (
                get_count_at(end_step, "begun")
                - get_count_at(read_step, "finished")
                - 1
            ).alias("overlap_count"),
            (
                get_count_at(read_step, "begun") - get_count_at(read_step, "finished")
            ).alias("open_at_start"),
        )
        .filter("overlap_count > 0")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play session with its time range, combat totals and anomaly rate."""
    return summarise_sessions(read_events(spark, data_dir))


def match_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much suspected cheaters contributed to each team and which teams played against them."""
    return assess_matches(read_events(spark, data_dir))


def impossible_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect speed and teleport cheats from positions, even when the client reports a normal speed."""
    return find_impossible_moves(read_events(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kill or death counters that decrease within a session, a sign of tampering or a client restart."""
    return find_counter_regressions(read_events(spark, data_dir))


def daily_combat_from_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual daily kills and deaths, which the feature table overcounts by summing cumulative counters."""
    return count_daily_combat(read_events(spark, data_dir))


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of anomalous events, which show when a cheat was switched on and off."""
    return find_streaks(read_events(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent sessions on the same account, a sign of account sharing or bots."""
    return find_overlapping_sessions(read_events(spark, data_dir))
