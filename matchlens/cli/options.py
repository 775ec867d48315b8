"""Shared CLI options: helpers that add argument groups to a parser and build objects from the parsed values."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from matchlens.functions.rules import DEFAULT_RULES, RuleBook
from matchlens.functions.times import DayRange, parse_date
from matchlens.schemas import METRICS
from matchlens.sources.lakehouse import Lakehouse
from matchlens.sources.topics import FileTopic, KafkaTopic, Topic
from matchlens.streaming.job import StreamJob


def day(text: str) -> date:
    """Parse an ISO-8601 date."""
    return parse_date(text)


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected key=value, got {text!r}")
    return key, value


def threshold(text: str) -> tuple[str, float]:
    """Parse a ``metric=limit`` pair and validate the metric name."""
    metric, limit = setting(text)
    if metric not in METRICS:
        raise ArgumentTypeError(f"the metric must be one of {', '.join(METRICS)}")
    return metric, float(limit)


def add_session(parser: ArgumentParser) -> None:
    """Add the Spark master and configuration options."""
    group = parser.add_argument_group("Spark")
    group.add_argument(
        "--master",
        help="cluster to run on; by default Spark's own configuration decides",
    )
    group.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def add_lakehouse(parser: ArgumentParser, required: bool = True) -> None:
    """Add the table location, naming and partitioning options."""
    group = parser.add_argument_group("tables")
    group.add_argument(
        "--root",
        required=required,
        help="path or URI of the folder that holds the tables",
    )
    group.add_argument(
        "--prefix", default="", help="goes before the namespace names bronze and silver"
    )
    group.add_argument(
        "--iceberg-catalog",
        help="keep the tables in this Iceberg catalog instead of as Parquet",
    )
    group.add_argument(
        "--player-buckets",
        type=int,
        default=Lakehouse.player_buckets,
        help="partitions of the tables keyed by player, fixed once they exist; default: %(default)s",
    )
    for table in ("raw_table", "anomaly_table", "feature_table"):
        option = f"--{table.replace('_', '-')}"
        group.add_argument(
            option, default=getattr(Lakehouse, table), help="default: %(default)s"
        )


def lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    """Build a ``Lakehouse`` from the ``add_lakehouse`` options."""
    table_names = (args.raw_table, args.anomaly_table, args.feature_table)
    return Lakehouse(
        spark,
        args.root,
        args.prefix,
        args.iceberg_catalog,
        *table_names,
        args.player_buckets,
    )


def add_topic(parser: ArgumentParser, required: bool = True) -> None:
    """Add the message source options."""
    group = parser.add_argument_group("source")
    source = group.add_mutually_exclusive_group(required=required)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read from these Kafka bootstrap servers"
    )
    source.add_argument(
        "--files", metavar="PATH", help="read from a Parquet dump of the topic"
    )
    group.add_argument(
        "--topic", default=KafkaTopic.topic, help="Kafka topic; default: %(default)s"
    )
    group.add_argument(
        "--start-at",
        type=instant,
        help="on a first start, skip Kafka messages before this time",
    )
    group.add_argument(
        "--batch-limit",
        type=int,
        help="most Kafka messages, or files, in one micro-batch",
    )


def topic(args: Namespace) -> Topic:
    """Build a file or Kafka ``Topic`` from the ``add_topic`` options."""
    if args.files:
        return FileTopic(args.files, args.batch_limit)
    return KafkaTopic(
        args.kafka,
        args.topic,
        args.start_at,
        args.batch_limit or KafkaTopic.max_messages_per_batch,
    )


def add_checkpoints(parser: ArgumentParser) -> None:
    """Add the streaming checkpoint location option."""
    parser.add_argument(
        "--checkpoints", help="folder for the checkpoints; default: <root>/checkpoints"
    )


def add_stream(parser: ArgumentParser) -> None:
    """Add all options needed by a streaming job that reads the topic."""
    add_lakehouse(parser)
    add_topic(parser)
    add_trigger(parser)


def add_trigger(parser: ArgumentParser) -> None:
    """Add the streaming trigger and checkpoint options."""
    add_checkpoints(parser)
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval",
        default=StreamJob.interval,
        help="time between batches; default: %(default)s",
    )
    trigger.add_argument(
        "--once", action="store_true", help="take what the source holds now, then stop"
    )


def build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    """Build a ``StreamJob`` from the ``add_lakehouse`` and ``add_trigger`` options."""
    return StreamJob(
        lakehouse(spark, args), args.checkpoints, None if args.once else args.interval
    )


def add_rules(parser: ArgumentParser) -> None:
    """Add the option to override the default rule thresholds."""
    parser.add_argument(
        "--threshold",
        type=threshold,
        action="append",
        default=[],
        metavar="METRIC=LIMIT",
        help="change a rule's limit",
    )


def rules(args: Namespace) -> RuleBook:
    """Build a ``RuleBook`` from the defaults and the ``add_rules`` overrides."""
    return DEFAULT_RULES.with_thresholds(**dict(args.threshold))


def add_days(parser: ArgumentParser) -> None:
    """Add the UTC date range options (default: all dates)."""
    parser.add_argument(
        "--from", dest="first", type=day, metavar="DAY", help="first UTC day to process"
    )
    parser.add_argument(
        "--to", dest="last", type=day, metavar="DAY", help="last UTC day to process"
    )


def days(args: Namespace) -> DayRange:
    """Build a ``DayRange`` from the ``add_days`` options."""
    return DayRange(args.first, args.last)


def add_data(parser: ArgumentParser, required: bool = True) -> None:
    """Add the input table directory option."""
    parser.add_argument(
        "--data",
        required=required,
        help="folder of input tables, each named <table>.parquet",
    )


def add_output(parser: ArgumentParser) -> None:
    """Add the options for writing or printing a result."""
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows to print without --output; default: %(default)s",
    )
