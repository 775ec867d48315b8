"""End-to-end workflow: ingest the topic, update the features, and run the reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from matchlens.functions.rules import DEFAULT_RULES, RuleBook
from matchlens.jobs.catalog import create_tables
from matchlens.jobs.daily_features import catch_up_features
from matchlens.plans.reports import stored_report
from matchlens.session import run_concurrently
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.topics import Topic, input_topic
from matchlens.streaming.ingest import run_ingest
from matchlens.streaming.job import StreamJob

log = logging.getLogger(__name__)

_REPORTS = ("latest-events", "latest-anomalies", "daily-risk")


def run_workflow(
    lakehouse: Lakehouse,
    topic: Topic,
    checkpoints: str | None = None,
    rules: RuleBook = DEFAULT_RULES,
) -> dict[str, list[Row]]:
    """Load the raw, anomaly and feature tables from the topic and return the report rows. Reruns are idempotent."""
    create_tables(lakehouse)
    run_ingest(topic, StreamJob(lakehouse, checkpoints, interval=None), rules)
    catch_up_features(lakehouse)
    results = run_concurrently(
        lakehouse.spark,
        [partial(_collect_report, lakehouse, name) for name in _REPORTS],
    )
    reports = dict(zip(_REPORTS, results, strict=True))
    for name, rows in reports.items():
        log.info("%s:\n%s", name, "\n".join(map(str, rows)))
    return reports


def _collect_report(lakehouse: Lakehouse, name: str) -> list[Row]:
    return stored_report(lakehouse, name).collect()


def topic_to_features_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow against an empty lakehouse and return the feature table."""
    lakehouse = Lakehouse.scratch(spark)
    run_workflow(lakehouse, input_topic(data_dir))
    return lakehouse.player_features().read()
