"""Helpers for building small test tables and comparing results."""

import json
import math
import os
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlens.schemas import MESSAGES_SCHEMA, RAW_EVENTS_SCHEMA, Columns, to_ddl
from matchlens.sources.dataset import INPUT_TABLES, input_path
from matchlens.statements import load_statement

BASE_TIME = datetime(2025, 3, 10, 12, tzinfo=UTC)
DAY = 86_400


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def event(seconds: float = 0, **values: object) -> dict:
    """Build a normal, on-time event ``seconds`` after ``BASE_TIME``, with ``values`` overriding the defaults."""
    defaults = {
        "event_id": f"e{seconds}",
        "event_time": timestamp_at(seconds),
        "event_received": timestamp_at(seconds),
        "player_id": "ann",
        "session_id": "s1",
        "match_id": "m1",
        "event_type": "player_action",
        "team_id": 1,
        "is_alive": True,
        "accuracy": 0.3,
        "reaction_time_ms": 250,
        "movement_speed": 5.0,
        "headshot_ratio": 0.2,
        "view_angle_change": 10.0,
    }
    return defaults | values


def payload(sent: Mapping) -> str:
    """Serialize an event to the JSON payload a client would send."""
    fields = {name: value for name, value in sent.items() if name != "event_received"}
    return json.dumps(fields, default=lambda ts: ts.isoformat().replace("+00:00", "Z"))


def make_message_rows(
    values: Iterable[bytes | str | None], first_offset: int = 0
) -> list[dict]:
    payloads = (value.encode() if isinstance(value, str) else value for value in values)
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "broker_time": timestamp_at(offset),
            "msg_value": value,
        }
        for offset, value in enumerate(payloads, first_offset)
    ]


def create_arrow_table(columns: Columns, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        dict(zip(columns, row, strict=True)) if isinstance(row, tuple) else row
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    )


def create_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows))


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, RAW_EVENTS_SCHEMA, rows)


def messages(spark: SparkSession, *values: bytes | str | None) -> DataFrame:
    return create_df(spark, MESSAGES_SCHEMA, make_message_rows(values))


def write_parquet_file(
    directory: Path | str, columns: Columns, rows: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a directory, simulating a producer."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    staging_path = Path(directory, "_unfinished")
    pq.write_table(create_arrow_table(columns, rows), staging_path)
    staging_path.rename(Path(directory, f"{uuid.uuid4().hex}.parquet"))


def list_data_files(location: str) -> set[str]:
    """Return a table's Parquet file paths, relative to its location."""
    return {
        str(file.relative_to(location)) for file in Path(location).glob("*=*/*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, including AQE changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted by non-float columns and then float columns, nulls last."""
    table = _as_arrow(result)
    table = table.select(columns) if columns else table
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )

    def sort_key(row: tuple) -> list:
        values = (row[index] for index in sort_indices)
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_close(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_rows_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _is_close(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def run_sql_in_duckdb(name: str, input_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(input_path(input_dir, table)).create_view(table)
        return connection.sql(load_statement(name)).to_arrow_table()
