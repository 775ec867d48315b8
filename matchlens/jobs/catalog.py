"""Jobs that set up the namespaces and core tables and list the catalog's contents."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from matchlens.functions.times import utc_day
from matchlens.plans.anomalies import detect_anomalies
from matchlens.plans.features import daily_features
from matchlens.session import run_concurrently
from matchlens.sources.dataset import read_events
from matchlens.sources.folders import Folder
from matchlens.sources.lakehouse import HELPER_COLUMNS, LAYERS, Lakehouse
from matchlens.sources.tables import Table, WriteResult
from matchlens.sources.views import register_views

_TABLE_LISTING_SCHEMA = "layer string, table_name string, column_count int, row_count bigint, day_count bigint"


def create_tables(lakehouse: Lakehouse) -> list[Table]:
    """Create both namespaces and the raw, anomaly and feature tables if they do not exist."""
    return [table.create() for table in lakehouse.core_tables()]


def register_tables(lakehouse: Lakehouse) -> None:
    """Register all stored tables so that a session without a persistent catalog can query them by name."""
    spark = lakehouse.spark
    for table in lakehouse.core_tables():
        table.attach()
    if lakehouse.iceberg_catalog:
        return
    for layer in LAYERS:
        for name in filter(
            str.isidentifier, Folder(spark, lakehouse.path(layer)).names()
        ):
            table, path = f"{lakehouse.namespace(layer)}.{name}", lakehouse.path(
                layer, name
            )
            has_partitions = any("=" in entry for entry in Folder(spark, path).names())
            if has_partitions and not spark.catalog.tableExists(table):
                spark.catalog.createTable(table, path, source="parquet")
                spark.catalog.recoverPartitions(table)
                register_views(lakehouse, layer, name)


def load_tables(lakehouse: Lakehouse, events: DataFrame) -> None:
    """Load the three core tables from an event export, overwriting the date partitions it covers."""
    raw_table, anomalies, features = create_tables(lakehouse)

    def write_derived() -> tuple[WriteResult, WriteResult]:
        result = anomalies.replace(detect_anomalies(events))
        return result, features.replace(
            daily_features(events, anomalies.read_partitions(result.partitions))
        )

    raw_result, derived_results = run_concurrently(
        lakehouse.spark, [partial(raw_table.replace, events), write_derived]
    )
    for table, derived_result in zip(
        (anomalies, features), derived_results, strict=True
    ):
        if stale_partitions := raw_result.partitions - derived_result.partitions:
            table.clear(stale_partitions)


def list_tables(lakehouse: Lakehouse) -> DataFrame:
    """List the catalog's tables in both namespaces with their column, row and distinct day counts."""
    spark = lakehouse.spark
    table_stats = []
    for layer in LAYERS:
        namespace = lakehouse.namespace(layer)
        for entry in spark.sql(f"SHOW TABLES IN {namespace}").collect():
            if not entry.isTemporary:
                table_stats.append(
                    _compute_table_stats(spark, layer, namespace, entry.tableName)
                )
    return (
        reduce(DataFrame.union, table_stats)
        if table_stats
        else spark.createDataFrame([], _TABLE_LISTING_SCHEMA)
    )


def _compute_table_stats(
    spark: SparkSession, layer: str, namespace: str, name: str
) -> DataFrame:
    spark.catalog.refreshTable(f"{namespace}.{name}")
    df = spark.table(f"{namespace}.{name}")
    return df.agg(
        lit(layer).alias("layer"),
        lit(name).alias("table_name"),
        lit(len(df.drop(*HELPER_COLUMNS).columns)).alias("column_count"),
        count("*").alias("row_count"),
        count_distinct(_get_date_column(df)).alias("day_count"),
    )


def _get_date_column(df: DataFrame) -> Column:
    """Return the first date column, falling back to the UTC date of ``event_time`` and then to null."""
    date_cols = [name for name, data_type in df.dtypes if data_type == "date"]
    if date_cols:
        return col(date_cols[0])
    return (
        utc_day("event_time") if "event_time" in df.columns else lit(None).cast("date")
    )


def catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the core tables, rerun creation to show it is idempotent, and return the table listing."""
    lakehouse = Lakehouse.scratch(spark)
    load_tables(lakehouse, read_events(spark, data_dir))
    create_tables(lakehouse)
    return list_tables(lakehouse)
