"""Tests for the CLI. Each command uses its own namespaces to simulate running in a new process."""

import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import matchlens
from matchlens.cli.commands import build_parser
from matchlens.learning.classifiers import cheat_classifier
from matchlens.schemas import MESSAGES_SCHEMA
from tests.support import (
    write_parquet_file,
    data_dir,
    event,
    make_message_rows,
    payload,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*argv: str) -> str:
        prefix = f"cli_{uuid.uuid4().hex[:8]}_"
        resolved_argv = [arg.replace("{prefix}", prefix) for arg in argv]
        args = build_parser().parse_args(
            [*resolved_argv, "--root", str(tmp_path / "lake"), "--prefix", prefix]
        )
        args.run(spark, args)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def topic(spark, tmp_path) -> str:
    sent_events = (
        event(0),
        event(0),
        event(1, accuracy=0.7),
        event(2, movement_speed=50.0),
    )
    write_parquet_file(
        tmp_path / "topic",
        MESSAGES_SCHEMA,
        make_message_rows(map(payload, sent_events)),
    )
    return str(tmp_path / "topic")


def test_end_to_end_from_ingest_to_reports(run, topic):
    run("ingest", "--files", topic, "--once", "--threshold", "accuracy=0.6")
    assert "2025-03-10:1rowswritten" in run("daily", "--now", "2025-03-11T00:30")
    assert "accuracy=0.7" in run("report", "latest-anomalies")
    assert "|2025-03-10|0|1|" in run("audit")
    assert "1rowswritten" in run("rebuild")
    run("compact")
    assert "|bronze|raw_events|30|3|1|" in run("tables")


def test_sql_reads_tables_written_by_earlier_commands(run, topic):
    run("alert", "--files", topic, "--once")
    run("monitor", "live-risk", "--files", topic, "--once")
    assert "|ann|" in run("sql", "SELECT key FROM {prefix}silver.alert_messages")
    assert "|4|" in run("sql", "SELECT total_events FROM {prefix}silver.live_risk")


@pytest.mark.parametrize(
    ("name", "selected", "expected"),
    [
        ("unique-events", "count(*)", "|4|"),
        ("player-alerts", "player_id, anomalies", "|ann|2|"),
        ("region-minutes", "count(*), sum(events), sum(anomalies)", "|3|5|2|"),
        ("anomaly-bursts", "count(*), min(anomalies)", "|5|5|"),
        ("play-periods", "count(*), sum(events), sum(anomalies)", "|2|3|2|"),
        ("live-risk", "count(*), sum(total_events), sum(total_anomalies)", "|2|5|2|"),
        (
            "smoothed-accuracy",
            "count(*), max(readings), round(max(ewma), 3)",
            "|2|4|0.556|",
        ),
        ("suspect-victims", "suspect_id, victim_id", "|ann|bob|"),
    ],
)
def test_monitor_processes_historical_backlog_with_custom_thresholds(
    run, tmp_path, name, selected, expected
):
    hits = [
        event(n, accuracy=0.7, damage_dealt=5)
        for n in (range(5) if name == "anomaly-bursts" else (0, 0))
    ]
    for batch in (
        [*hits, event(2, player_id="bob", team_id=2, is_alive=False), event(3600)],
        [event(3700)],
    ):
        rows = [
            {"broker_time": row["event_time"], "msg_value": payload(row).encode()}
            for row in batch
        ]
        write_parquet_file(tmp_path / "backlog", MESSAGES_SCHEMA, rows)
        run(
            "monitor",
            name,
            "--files",
            str(tmp_path / "backlog"),
            "--once",
            "--threshold",
            "accuracy=0.6",
        )
    assert expected in run(
        "sql", f"SELECT {selected} FROM {{prefix}}silver.{name.replace('-', '_')}"
    )


def test_sql_joins_topic_to_stored_tables(spark, run, topic):
    run("ingest", "--files", topic, "--once")
    write_parquet_file(
        topic, MESSAGES_SCHEMA, make_message_rows([payload(event(9))], first_offset=4)
    )
    spark.catalog.dropTempView("telemetry_topic")
    query = "SELECT msg_offset, event_id FROM telemetry_topic ANTI JOIN {prefix}bronze.raw_events USING (event_id)"
    assert run("sql", query, "--files", topic).splitlines()[3:-2] == ["|4|e9|"]


def test_schema_evolution_maintenance_retention_and_export_commands(
    run, topic, tmp_path
):
    data_args = ("--data", data_dir("sf0.001"))
    run("declare-fields", "ping_ms=int")
    write_parquet_file(
        topic,
        MESSAGES_SCHEMA,
        make_message_rows([payload(event(9, ping_ms=31))], first_offset=4),
    )
    run("ingest", "--files", topic, "--once", "--broker-clock")
    run("maintain", *data_args)
    assert len(list(Path(run("export-clips").strip()).glob("*.json"))) == 1
    assert "|0|0|NULL|" in run(
        "retrain",
        *data_args,
        "--split",
        "2025-03-11",
        "--model-path",
        str(tmp_path / "models"),
    )
    assert "4rowsarchived" in run("expire", *data_args, "--days", "7")
    assert "|31|" in run(
        "sql", "SELECT max(ping_ms) FROM {prefix}bronze.raw_events_archive"
    )


def test_queries_and_nightly_jobs_run_on_stored_raw_table(run, topic):
    data_args = ("--data", data_dir("sf0.001"))
    run("ingest", "--files", topic, "--once")
    assert "|inserted|1|" in run("refresh", "--since", "2025-01-01")
    assert "|4|1|1|2025-03-10|2025-03-10|" in run(
        "query", "raw_events_summary", *data_args
    )
    assert run("query", "stream_model_scoring", *data_args).count("|ann|") == 4
    assert "|2025-03-10|1|1|1|1|" in run("activity")
    run("compare-models", *data_args)
    run("publish")
    listing = run("tables")
    assert "|model_scores_daily|7|4|1|" in listing
    assert "|player_features_latest|9|1|1|" in listing


def test_current_profiles_match_profile_history(run):
    run("profiles", "--data", data_dir("sf0.001"))
    run("follow-profiles", "--data", data_dir("sf0.001"), "--once")
    base_query = "SELECT player_id, nickname, home_region, rank_tier, device_id FROM {prefix}silver."
    history_output = run(
        "sql", f"{base_query}profile_history WHERE is_current ORDER BY player_id"
    )
    assert history_output.count("\n") > 10
    assert history_output == run(
        "sql", f"{base_query}current_profiles WHERE NOT is_deleted ORDER BY player_id"
    )


def test_saved_classifier_labels_new_sessions(spark, run, topic, tmp_path):
    cheat_classifier(spark, data_dir("sf0.01"), model_path=str(tmp_path / "model"))
    run("ingest", "--files", topic, "--once")
    assert "|ann|s1|" in run("classify", "--model-path", str(tmp_path / "model"))


@pytest.mark.parametrize(
    "argv",
    [
        ["daily", "2025-02-30", "--root", "unused"],
        ["rebuild", "--threshold", "luck=1", "--root", "unused"],
        ["ingest", "--root", "unused"],
        ["query", "unknown", "--data", "unused"],
    ],
)
def test_exits_on_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        build_parser().parse_args(argv)


def test_query_runs_without_package_on_executors_and_cleans_up_temp_data(tmp_path):
    package_parent = str(Path(matchlens.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {package_parent!r}); from matchlens.cli import main; main()"
    argv = [
        "query",
        "linked_accounts",
        "--data",
        data_dir("sf0.01"),
        "--output",
        "result",
        "--master",
        "local[2]",
    ]
    spark_conf = f"spark.checkpoint.dir={tmp_path / 'shared'}"
    subprocess.run(
        [sys.executable, "-c", script, *argv, "--conf", spark_conf],
        cwd=tmp_path,
        check=True,
        timeout=300,
    )
    assert pq.read_table(tmp_path / "result").num_rows > 0
    assert not list(tmp_path.glob("shared/matchlens-*"))
