"""Readers for input tables stored at ``<data_dir>/<name>.parquet``, as a single file or a directory.

Set ``spark.matchlens.input.<name>`` to read an input from a catalog table instead.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlens import schemas
from matchlens.sources.folders import Folder

INPUT_TABLES = {
    "raw_events": schemas.RAW_EVENTS_SCHEMA,
    "telemetry_messages": schemas.MESSAGES_SCHEMA,
    "profile_changes": schemas.PROFILE_CHANGES_SCHEMA,
    "session_reviews": schemas.SESSION_REVIEWS_SCHEMA,
    "feature_requests": schemas.FEATURE_REQUESTS_SCHEMA,
    "detection_rules": schemas.DETECTION_RULES_SCHEMA,
    "scoring_models": schemas.SCORING_MODELS_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 256 * 2**20


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def input_setting(name: str) -> str:
    """Return the config key that redirects an input to a catalog table."""
    return f"spark.matchlens.input.{name}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if table := spark.conf.get(input_setting(name), None):
        return spark.table(table).select(*INPUT_TABLES[name])
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        input_path(data_dir, name)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events."""
    return read_input(spark, data_dir, "raw_events")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the moderators' session reviews."""
    return read_input(spark, data_dir, "session_reviews")


def read_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player profile change feed."""
    return read_input(spark, data_dir, "profile_changes")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as an unordered stream, for stateless jobs."""
    if table := spark.conf.get(input_setting(name), None):
        return spark.readStream.table(table).select(*INPUT_TABLES[name])
    return stream_parquet(spark, input_path(data_dir, name), INPUT_TABLES[name])


def stream_parquet(
    spark: SparkSession, path: str, columns: schemas.Columns, **options: object
) -> DataFrame:
    """Stream a Parquet file or directory. By default, the micro-batch size scales with cluster parallelism."""
    if "maxFilesPerTrigger" not in options:
        options["maxBytesPerTrigger"] = (
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    if not Folder(spark, path).exists():
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        parent, separator, name = path.rstrip("/").rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schemas.to_ddl(columns))
        .options(**options)
        .parquet(path)
    )
