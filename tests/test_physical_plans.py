"""Tests for the physical plan properties needed to scale on a large cluster."""

import math
import re
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from matchlens.functions.times import DayRange
from matchlens.jobs.maintenance import find_duplicate_ids
from matchlens.operators.bucketed import BucketedJoinSide
from matchlens.operators.joins import look_up
from matchlens.operators.ranking import latest
from matchlens.operators.similarity import find_similar_sets
from matchlens.plans.reports import report_latest_anomalies, report_top_risk
from matchlens.plans.sessions import counter_regressions, impossible_movement
from matchlens.plans.statistics import (
    ewma_anomalies,
    flag_rolling_zscores,
    flag_ewma_breaches,
    rolling_zscore_anomalies,
)
from matchlens.plans.topic import topic_batch_read
from matchlens.schemas import METRICS
from matchlens.session import session_settings
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import (
    Folder,
    IterationCheckpoint,
    materialise,
    shared_root,
)
from matchlens.sources.lakehouse import Lakehouse
from tests.support import data_dir, get_executed_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


def test_latest_anomalies_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_executed_plan(report_latest_anomalies(spark, data_dir("sf0.001")))
    assert "GreaterThan(accuracy,0.85)" in plan
    assert "position_x" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_date_filter_is_pushed_down(spark):
    single_day_df = read_events(spark, data_dir("sf0.001")).filter(
        DayRange.of("2025-03-10").holds_time("event_time")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThan\(event_time",
        get_executed_plan(single_day_df),
    )


def test_individual_dates_are_pushed_down_as_timestamp_ranges(spark):
    lakehouse = Lakehouse.scratch(spark, read_events(spark, data_dir("sf0.001")))
    plan = get_executed_plan(lakehouse.read_event_days(["1970-01-01", "2025-03-10"]))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)
    assert (
        pushed_filters[1].count("GreaterThanOrEqual(event_time")
        == pushed_filters[1].count("LessThan(event_time")
        == 2
    )


def test_compaction_duplicate_check_reads_only_event_id(spark):
    assert "ReadSchema: struct<event_id:string>" in get_executed_plan(
        find_duplicate_ids(read_events(spark, data_dir("sf0.001")))
    )


def test_split_group_is_windowed_by_segment_and_avoids_single_partition(
    spark, tiny_tasks
):
    plan = get_executed_plan(ewma_anomalies(spark, data_dir("sf0.001")))
    assert "_segment" in plan and "SinglePartition" not in plan


@pytest.fixture
def long_history(spark):
    """Yield 21 events for each of 5,000 players, with Spark set to one shuffle partition.

    Each player's last event is an outlier in every metric.
    """
    event_index = col("id") % 21
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        yield spark.range(21 * 5000).select(
            floor(col("id") / 21).cast("string").alias("player_id"),
            timestamp_seconds("id").alias("event_time"),
            col("id").cast("string").alias("event_id"),
            *(
                when(event_index == 20, 10_000)
                .otherwise(event_index % 2 / 10)
                .alias(metric)
                for metric in METRICS
            ),
        )


def count_rows_per_partition(df) -> list[int]:
    return [
        size
        for _, size in collect_sorted_rows(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]


def test_ewma_partition_count_scales_with_input_size(long_history):
    sizes = count_rows_per_partition(flag_ewma_breaches(long_history))
    assert sum(sizes) == 5000 * (20 + 4)
    assert max(sizes) < sum(sizes) / 2


def test_rolling_zscore_partition_count_scales_with_input_size(long_history):
    sizes = count_rows_per_partition(flag_rolling_zscores(long_history))
    assert sum(sizes) == 5000 * len(METRICS)
    assert max(sizes) < sum(sizes) / 2


def test_bucketed_join_side_avoids_shuffle_and_splits_hot_key(spark, tiny_tasks):
    skewed_df = spark.range(400).withColumn("key", greatest(col("id") - 299, lit(0)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = BucketedJoinSide.store(skewed_df, "key").join(
            spark.range(51).toDF("key")
        )
        assert "Bucketed: true" in get_executed_plan(joined_df)
        assert collect_sorted_rows(joined_df, "id") == [(i,) for i in range(350)]
        assert (
            joined_df.filter("key = 0").select(spark_partition_id()).distinct().count()
            > 3
        )


def test_pairs_of_identical_sets_are_distributed_across_partitions(spark):
    identical_sets_df = spark.range(3000).select(
        col("id").alias("owner"), lit(0).alias("page"), lit(1).alias("item")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pairs_df = find_similar_sets(identical_sets_df, Fraction(7, 10)).withColumn(
            "task", spark_partition_id()
        )
        partition_stats = (
            pairs_df.groupBy("task")
            .agg(count("*"), F.sum(col("owner_b") - col("owner_a")))
            .collect()
        )
    _, sizes, id_diff_sums = zip(*partition_stats, strict=True)
    assert (sum(sizes), sum(id_diff_sums)) == (math.comb(3000, 2), math.comb(3001, 3))
    assert max(sizes) < sum(sizes) / 4


def test_decoding_avoids_python_udfs_and_shuffles(spark):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(topic_batch_read(spark, data_dir("sf0.001"))),
    )


@pytest.mark.parametrize(
    "query",
    [
        report_top_risk,
        rolling_zscore_anomalies,
        ewma_anomalies,
        impossible_movement,
        counter_regressions,
    ],
)
def test_events_are_read_and_shuffled_once(spark, query):
    plan = get_executed_plan(query(spark, data_dir("sf0.001")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_latest_applies_partial_window_group_limit_before_shuffle(spark):
    latest_df = latest(
        read_events(spark, data_dir("sf0.001")), ["player_id"], ["event_time"]
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(latest_df))


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 20_000, lit(0))
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, settings):
        assert "skew=true" in get_executed_plan(
            look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = IterationCheckpoint(spark)
    state_df = spark.range(1, numPartitions=1)
    for _ in range(3):
        state_df = checkpoint.advance(state_df.withColumn("id", col("id") + 1))
    (file,) = state_df.inputFiles()
    assert state_df.first().id == 3
    assert len(Folder(spark, file.rsplit("/", 2)[0]).names()) == 1


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
