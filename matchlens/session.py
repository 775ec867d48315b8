"""Spark session setup. The library returns the same results in any session, regardless of its time zone."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_QUIET_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless overridden by the cluster configuration or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "matchlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_QUIET_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when each job ends instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def unsorted_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so partitioned writes skip a sort that could spill."""
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": 32,
        # Spark would otherwise run a union of single-partition branches as a single task.
        "spark.sql.unionOutputPartitioning": False,
    }
    return session_settings(spark, settings)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
