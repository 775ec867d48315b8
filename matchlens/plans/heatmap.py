"""Map heatmaps of player activity, deaths and anomalies."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    try_divide,
    when,
)

from matchlens.functions.columns import record, explode_structs
from matchlens.functions.rules import is_anomaly
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import materialise

# Coordinates beyond this magnitude are treated as invalid and filtered out.
_MAX_COORDINATE = 1e9


def map_activity(events: DataFrame, cell_metres: float = 10.0) -> DataFrame:
    """Aggregate events for each visited grid cell and for its area, the 3x3 neighbourhood centred on it.

    ``area_lift`` is the area's anomaly rate divided by the map-wide rate. Events are scanned once and
    pre-aggregated to one row per cell and flagged player before being exploded to neighbouring cells.
    """
    x, y = col("position_x"), col("position_y")
    counts = materialise(
        events.filter(
            x.between(-_MAX_COORDINATE, _MAX_COORDINATE)
            & y.between(-_MAX_COORDINATE, _MAX_COORDINATE)
        )
        .groupBy(
            floor(x / cell_metres),
            floor(y / cell_metres),
            when(is_anomaly(), col("player_id")),
        )
        .agg(count("*"), count_if(~col("is_alive")), count_if(is_anomaly()))
        .toDF("x", "y", "flagged_player", "events", "death_events", "anomalies")
    )
    (overall_rate,) = counts.agg(
        try_divide(F.sum("anomalies"), F.sum("events"))
    ).first()
    neighbourhood = explode_structs(
        record(cell_x=col("x") + dx, cell_y=col("y") + dy, own=int(dx == dy == 0))
        for dx, dy in product((-1, 0, 1), repeat=2)
    )
    return (
        counts.select("*", neighbourhood)
        .groupBy("cell_x", "cell_y")
        .agg(
            *(
                F.sum(col(name) * col("own")).alias(name)
                for name in ("events", "death_events", "anomalies")
            ),
            F.sum("events").alias("area_events"),
            count_distinct("flagged_player").alias("area_flagged_players"),
            (F.sum("anomalies") / F.sum("events")).alias("area_rate"),
        )
        .filter("events > 0")
        .withColumn("area_lift", try_divide("area_rate", lit(overall_rate or 0.0)))
    )


def map_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events, deaths and anomalies per map cell, to locate glitches and exploits that inflate anomaly counts."""
    return map_activity(read_events(spark, data_dir))
