"""The commands. Each one's docstring is its help text."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from matchlens.cli import options
from matchlens.jobs.activity import estimate_active_players, write_activity_sketches
from matchlens.jobs.ad_hoc import run_sql
from matchlens.jobs.anomalies import audit_anomalies, rebuild_anomalies
from matchlens.jobs.catalog import (
    register_tables,
    create_tables,
    list_tables,
    load_tables,
)
from matchlens.jobs.daily_features import (
    backfill_features,
    run_daily_features,
    upsert_features,
)
from matchlens.jobs.evidence import export_evidence
from matchlens.jobs.feature_store import publish_features
from matchlens.jobs.maintenance import (
    compact_raw_events,
    decode_replay,
    find_deleted_players,
    erase_players,
    merge_replay,
    run_maintenance,
)
from matchlens.jobs.profiles import merge_profile_changes
from matchlens.jobs.retention import expire_events
from matchlens.jobs.workflow import run_workflow
from matchlens.learning.classifiers import apply_classifier
from matchlens.learning.release import release_model
from matchlens.learning.scoring import start_model_scoring, write_daily_scores
from matchlens.plans.reports import STORED_REPORTS, stored_report
from matchlens.plans.topic import to_raw_events
from matchlens.queries import find_queries
from matchlens.session import session_settings
from matchlens.sources.dataset import (
    input_setting,
    read_events,
    read_input,
    read_profile_changes,
    read_reviews,
    stream_input,
)
from matchlens.sources.topics import KafkaTopic
from matchlens.streaming.alerts import start_alert_cooldown, start_alert_messages
from matchlens.streaming.cleaning import start_dedup, start_quarantine
from matchlens.streaming.ingest import run_ingest
from matchlens.streaming.job import JobStarter
from matchlens.streaming.monitors import (
    start_anomaly_bursts,
    start_play_periods,
    start_region_monitor,
)
from matchlens.streaming.players import (
    start_live_risk,
    start_profile_upsert,
    start_smoothed_accuracy,
)
from matchlens.streaming.watch import start_convicted_watch, start_suspect_victims

# The monitors that look for anomalies and so take rules, and the others.
_RULE_MONITORS = {
    "player-alerts": start_alert_cooldown,
    "region-minutes": start_region_monitor,
    "anomaly-bursts": start_anomaly_bursts,
    "play-periods": start_play_periods,
    "live-risk": start_live_risk,
    "suspect-victims": start_suspect_victims,
}
_MONITORS = {
    **_RULE_MONITORS,
    "unique-events": start_dedup,
    "smoothed-accuracy": start_smoothed_accuracy,
}


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the namespaces and core tables, and load them from the raw events in --data if given."""
    lakehouse = options.lakehouse(spark, args)
    create_tables(lakehouse)
    if args.data:
        load_tables(lakehouse, read_events(spark, args.data))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the raw and anomaly tables."""
    run_ingest(
        options.topic(args),
        options.build_stream_job(spark, args),
        options.rules(args),
        args.broker_clock,
    )


def declare_fields(spark: SparkSession, args: Namespace) -> None:
    """Widen the raw table to further wire fields, which ingestion decodes from its next start on."""
    lakehouse = options.lakehouse(spark, args)
    lakehouse.added_fields().declare(dict(args.fields))
    lakehouse.raw_events().create()


def daily(spark: SparkSession, args: Namespace) -> None:
    """Replace one day of the feature table, by default yesterday in UTC."""
    clock = {"clock": lambda: args.now} if args.now else {}
    run = run_daily_features(options.lakehouse(spark, args), args.day, **clock)
    print(f"{run.day}: {run.rows_written} rows written")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace a range of days of the feature table, by default all."""
    print(
        f"{backfill_features(options.lakehouse(spark, args), options.days(args))} rows written"
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute only the player-days that got events since a given time."""
    lakehouse = options.lakehouse(spark, args)
    arrivals = lakehouse.raw_events().attach().read_written_since(args.since)
    arrivals = arrivals.filter(col("event_received") >= args.since)
    _write_or_show(
        upsert_features(lakehouse, arrivals, options.rules(args))
        .groupBy("change_kind")
        .count(),
        args,
    )


def workflow(spark: SparkSession, args: Namespace) -> None:
    """Ingest what the topic holds, update the features, and log the main reports."""
    run_workflow(
        options.lakehouse(spark, args),
        options.topic(args),
        args.checkpoints,
        options.rules(args),
    )


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the stored tables with their columns, rows and days counted."""
    lakehouse = options.lakehouse(spark, args)
    register_tables(lakehouse)
    _write_or_show(list_tables(lakehouse), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the analysts' standing reports on the stored tables."""
    _write_or_show(stored_report(options.lakehouse(spark, args), args.name), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the stored tables, such as bronze.raw_events, and on a given topic as telemetry_topic."""
    topic = options.topic(args) if args.files or args.kafka else None
    _write_or_show(run_sql(options.lakehouse(spark, args), args.statement, topic), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables; with --root, events come from the stored raw table."""
    chosen = find_queries()[args.name]
    if args.model_path and "model_path" not in inspect.signature(chosen).parameters:
        raise SystemExit(f"{args.name} trains no model")
    kept = {"model_path": args.model_path} if args.model_path else {}
    redirected = {}
    if args.root:
        redirected[input_setting("raw_events")] = (
            options.lakehouse(spark, args).raw_events().attach().name
        )
    with session_settings(spark, redirected):
        _write_or_show(chosen(spark, args.data, **kept), args)


def classify(spark: SparkSession, args: Namespace) -> None:
    """Label the stored sessions of a range of days with a classifier that a query has saved."""
    _write_or_show(
        apply_classifier(
            options.lakehouse(spark, args).read_events(options.days(args)),
            args.model_path,
        ),
        args,
    )


def compare_models(spark: SparkSession, args: Namespace) -> None:
    """Store each player's daily scores under every saved model in --data, for a range of days."""
    models = read_input(spark, args.data, "scoring_models")
    write_daily_scores(options.lakehouse(spark, args), models, options.days(args))


def activity(spark: SparkSession, args: Namespace) -> None:
    """Sketch the players of a range of days, and estimate daily and weekly players from all stored sketches."""
    sketches = write_activity_sketches(
        options.lakehouse(spark, args), options.days(args)
    )
    _write_or_show(
        estimate_active_players(sketches.read()).orderBy(desc("activity_date")), args
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """List the days on which the anomaly table does not match the raw table."""
    _write_or_show(
        audit_anomalies(
            options.lakehouse(spark, args), options.rules(args), options.days(args)
        ),
        args,
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the anomaly table from the raw table."""
    print(
        f"{rebuild_anomalies(options.lakehouse(spark, args), options.rules(args), options.days(args))} rows written"
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Read the whole topic again, and add the events that the raw table lacks."""
    print(
        merge_replay(
            options.lakehouse(spark, args),
            decode_replay(options.topic(args).batch(spark)),
        )
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the raw table without retries and unreadable rows, in few large files."""
    compact_raw_events(options.lakehouse(spark, args))


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the accounts that the profile changes in --data have deleted from events, features and scores."""
    players = find_deleted_players(read_profile_changes(spark, args.data))
    _write_or_show(erase_players(options.lakehouse(spark, args), players), args)


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact, erase the accounts that the profile changes in --data have deleted, and rebuild the anomalies."""
    run_maintenance(
        options.lakehouse(spark, args),
        read_profile_changes(spark, args.data),
        options.rules(args),
    )


def expire(spark: SparkSession, args: Namespace) -> None:
    """Move old raw events to the archive, except the matches of cheaters whom the reviews in --data confirm."""
    moved = expire_events(
        options.lakehouse(spark, args),
        read_reviews(spark, args.data),
        args.days,
        args.now,
    )
    print(f"{moved} rows archived")


def export_clips(spark: SparkSession, args: Namespace) -> None:
    """Replace the moderators' export with one JSON document per clip around the critical anomalies of some days."""
    print(export_evidence(options.lakehouse(spark, args), options.days(args)))


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train an event model on the reviews in --data, and save it with the earlier ones, deployed if it is better."""
    events = options.lakehouse(spark, args).read_events()
    saved = read_input(spark, args.data, "scoring_models")
    _write_or_show(
        release_model(
            events, read_reviews(spark, args.data), saved, args.split, args.model_path
        ),
        args,
    )


def profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge the profile changes in --data into the type 2 profile history."""
    merge_profile_changes(
        options.lakehouse(spark, args), read_profile_changes(spark, args.data)
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Bring the weekly features and the serving table up to date for a range of days."""
    publish_features(options.lakehouse(spark, args), options.days(args))


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the live tables current from the topic."""
    start = _MONITORS[args.name]
    rules = [options.rules(args)] if args.name in _RULE_MONITORS else []
    _run_stream(
        spark,
        args,
        lambda messages, job: start(
            to_raw_events(messages, broker_clock=True), job, *rules
        ),
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Stream valid messages into one table and the others into quarantine."""
    _run_stream(spark, args, start_quarantine)


def alert(spark: SparkSession, args: Namespace) -> None:
    """Publish high and critical anomalies as keyed JSON messages."""
    target = (
        KafkaTopic(args.alert_servers, args.alert_topic) if args.alert_servers else None
    )
    _run_stream(
        spark,
        args,
        lambda messages, job: start_alert_messages(
            messages, job, options.rules(args), target
        ),
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score arriving events with the live one of the saved models in --data."""
    models = read_input(spark, args.data, "scoring_models")
    _run_stream(
        spark,
        args,
        lambda sent, job: start_model_scoring(
            to_raw_events(sent, broker_clock=True), job, models
        ),
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Record the messages of players whom the reviews in --data have convicted."""
    reviews = read_reviews(spark, args.data)
    _run_stream(
        spark,
        args,
        lambda messages, job: start_convicted_watch(
            messages, job, reviews, options.rules(args)
        ),
    )


def follow_profiles(spark: SparkSession, args: Namespace) -> None:
    """Keep each player's current profile, from the files of profile changes that appear in --data."""
    job = options.build_stream_job(spark, args)
    job.wait(
        start_profile_upsert(stream_input(spark, args.data, "profile_changes"), job)
    )


def build_parser() -> ArgumentParser:
    """A parser whose result has the chosen command as ``run``."""
    parser = ArgumentParser(
        prog="matchlens",
        description="Game telemetry analytics and cheat detection on Spark.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *groups: Callable[[ArgumentParser], None], **details: object
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **details
        )
        added.set_defaults(run=run)
        for add_group in (*groups, options.add_session):
            add_group(added)
        return added

    stored = options.add_lakehouse
    shown = options.add_output
    stream = options.add_stream
    options.add_data(command(setup, stored), required=False)
    ingestion = command(ingest, stream, options.add_rules)
    ingestion.add_argument(
        "--broker-clock",
        action="store_true",
        help="take the broker's time as event_received",
    )
    widening = command(declare_fields, stored)
    widening.add_argument(
        "fields",
        nargs="+",
        type=options.setting,
        metavar="NAME=TYPE",
        help="all added fields",
    )
    nightly = command(daily, stored)
    nightly.add_argument(
        "day", nargs="?", type=options.day, help="the UTC day to process"
    )
    nightly.add_argument(
        "--now",
        type=options.instant,
        help="set the clock that decides which day was yesterday",
    )
    command(backfill, stored, options.add_days)
    recent = command(refresh, stored, options.add_rules, shown)
    recent.add_argument(
        "--since",
        type=options.instant,
        required=True,
        help="take the events received from then on",
    )
    command(
        workflow, stored, options.add_topic, options.add_checkpoints, options.add_rules
    )

    command(tables, stored, shown)
    command(report, stored, shown).add_argument("name", choices=STORED_REPORTS)
    ad_hoc = command(sql, stored, shown)
    ad_hoc.add_argument("statement")
    options.add_topic(ad_hoc, required=False)
    queries = find_queries()
    listing = "\n".join(
        f"  {name}\n      {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    ready_made = command(
        query,
        options.add_data,
        shown,
        epilog=f"queries:\n{listing}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    ready_made.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    ready_made.add_argument(
        "--model-path", help="keep the model that the query trains in this new folder"
    )
    options.add_lakehouse(ready_made, required=False)
    command(classify, stored, options.add_days, shown).add_argument(
        "--model-path", required=True
    )
    command(compare_models, stored, options.add_data, options.add_days)
    release = command(retrain, stored, options.add_data, shown)
    release.add_argument(
        "--split",
        type=options.day,
        required=True,
        help="train on the verdicts before this UTC day",
    )
    release.add_argument(
        "--model-path", required=True, help="new folder for the model table"
    )
    command(activity, stored, options.add_days, shown)

    command(audit, stored, options.add_rules, options.add_days, shown)
    command(rebuild, stored, options.add_rules, options.add_days)
    command(replay, stored, options.add_topic)
    command(compact, stored)
    command(erase, stored, options.add_data, shown)
    command(maintain, stored, options.add_data, options.add_rules)
    expiry = command(expire, stored, options.add_data)
    expiry.add_argument(
        "--days",
        type=int,
        required=True,
        help="how long events stay after they were received",
    )
    expiry.add_argument("--now", type=options.instant, help="set the clock")
    command(export_clips, stored, options.add_days)
    command(profiles, stored, options.add_data)
    command(publish, stored, options.add_days)

    command(monitor, stream, options.add_rules).add_argument("name", choices=_MONITORS)
    command(validate, stream)
    alerting = command(alert, stream, options.add_rules)
    alerting.add_argument(
        "--alert-servers", help="also send the alerts to these Kafka bootstrap servers"
    )
    alerting.add_argument(
        "--alert-topic", default="anomaly.alerts", help="default: %(default)s"
    )
    command(score, stream, options.add_data)
    command(watch, stream, options.add_data, options.add_rules)
    command(follow_profiles, stored, options.add_data, options.add_trigger)
    return parser


def _run_stream(spark: SparkSession, args: Namespace, start: JobStarter) -> None:
    job = options.build_stream_job(spark, args)
    job.wait(start(options.topic(args).stream(spark), job))


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
