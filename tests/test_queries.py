"""Helpers and tests for validating the built-in queries against their reference SQL."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from matchlens.operators.groups import MAX_GROUP_ROWS_SETTING
from matchlens.queries import find_queries
from matchlens.session import session_settings
from matchlens.sources.replay import MIN_SLICES_SETTING
from matchlens.statements import statement_names
from tests import awkward
from tests.support import assert_same_rows, run_sql_in_duckdb

QUERIES = find_queries()

# Queries with one column that SQL cannot reproduce: query -> (reference statement, excluded column).
PARTIAL_SQL_REFERENCES = {
    "daily_features_job": ("features_of_one_day", "last_updated"),
    "daily_features_yesterday": ("features_of_yesterday", "last_updated"),
    "daily_features_backfill": ("player_days", "last_updated"),
    "daily_features_rerun": ("features_after_rerun", "last_updated"),
    "features_incremental_upsert": ("features_after_upsert", "last_updated"),
    "topic_to_features_run": ("features_of_topic", "last_updated"),
    "stream_ingest_job": ("decoded_events", "event_received"),
    "stream_alert_messages": ("grave_anomalies", "alert_value"),
}
QUERIES_WITH_REFERENCE_SQL = sorted(
    (QUERIES.keys() & set(statement_names())) | PARTIAL_SQL_REFERENCES.keys()
)


def assert_matches_reference_sql(
    spark: SparkSession, query_name: str, input_dir: str
) -> None:
    result = QUERIES[query_name](spark, input_dir).toArrow()
    statement_name, excluded_column = PARTIAL_SQL_REFERENCES.get(
        query_name, (query_name, None)
    )
    if excluded_column:
        assert result[excluded_column].null_count == 0
        result = result.drop_columns(excluded_column)
    assert_same_rows(result, run_sql_in_duckdb(statement_name, input_dir))


@pytest.fixture(scope="module")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return awkward.write_input_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def awkward_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a non-UTC session with ANSI mode off that splits even small groups and replays in more micro-batches."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": False,
        MAX_GROUP_ROWS_SETTING: 20,
        MIN_SLICES_SETTING: 3,
    }
    with session_settings(spark, settings):
        yield spark


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
