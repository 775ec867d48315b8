"""Shared fixtures: a session-scoped local SparkSession and isolated tables for each test."""

import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchlens.operators.groups import MAX_GROUP_ROWS_SETTING
from matchlens.session import build_session, session_settings
from matchlens.sources.lakehouse import Lakehouse
from matchlens.streaming.job import StreamJob

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
    }
    with build_session("matchlens tests", "local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def lakehouse(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(
        spark,
        str(tmp_path / "lake"),
        prefix=f"test_{uuid.uuid4().hex[:8]}_",
        player_buckets=2,
    )


@pytest.fixture
def job(lakehouse: Lakehouse) -> StreamJob:
    """Return a streaming job that processes all available data and stops."""
    return StreamJob(lakehouse, interval=None, state_partitions=2)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task group limit to 20 rows so that small inputs trigger group splitting."""
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: 20}):
        yield
