"""Jobs that audit the anomaly table against the stored events and rebuild it from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from matchlens.functions.rules import DEFAULT_RULES, RuleBook
from matchlens.functions.times import ALL_DAYS, DayRange, utc_day
from matchlens.plans.anomalies import detect_anomalies
from matchlens.schemas import ANOMALY_EVENTS_SCHEMA
from matchlens.sources.dataset import read_events
from matchlens.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def audit_anomalies(
    lakehouse: Lakehouse, rules: RuleBook = DEFAULT_RULES, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count missing and surplus rows for each day where the anomaly table differs from the recomputed anomalies."""
    expected = detect_anomalies(lakehouse.read_events(days), rules).withColumn(
        "owed", lit(1)
    )
    actual = lakehouse.anomaly_events().attach().read(days).withColumn("owed", lit(-1))
    delta = col("owed")
    return (
        expected.unionByName(actual)
        .groupBy(*ANOMALY_EVENTS_SCHEMA)
        .agg(F.sum(delta).alias("owed"))
        .filter(delta != 0)
        .groupBy(utc_day("event_time").alias("event_date"))
        .agg(
            F.sum(greatest(delta, lit(0))).alias("missing"),
            F.sum(greatest(-delta, lit(0))).alias("surplus"),
        )
    )


def rebuild_anomalies(
    lakehouse: Lakehouse, rules: RuleBook = DEFAULT_RULES, days: DayRange = ALL_DAYS
) -> int:
    """Overwrite the anomaly partitions in ``days``, clearing any that are now empty, and return the row count."""
    table = lakehouse.anomaly_events().create()
    for table_to_check in (lakehouse.raw_events(), table):
        table_to_check.require_whole_loads()
    existing_days = [day for day in table.partitions() if day in days]
    rows_written = table.replace(
        detect_anomalies(lakehouse.read_events(days), rules), existing_days
    ).rows
    log.info("wrote %d rows to %s", rows_written, table.name)
    return rows_written


def anomaly_table_rebuild(
    spark: SparkSession, data_dir: str, rules: RuleBook = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the anomaly table from all stored events, e.g. after a rule change, and return its rows."""
    lakehouse = Lakehouse.scratch(spark, read_events(spark, data_dir))
    rebuild_anomalies(lakehouse, rules)
    return lakehouse.anomaly_events().read()
