"""Reference DuckDB SQL for each query, used to document its result and to test the Spark implementation.

The statements live in each package's ``sql`` directory. They expect the input tables to be registered as
views and the time zone to be UTC. A ``${name}`` placeholder references another statement by name.
"""

import re
from functools import cache
from importlib.resources import files

from matchlens.queries import QUERY_PACKAGES


@cache
def _read_sql_files() -> dict[str, str]:
    sql_files = (
        file
        for package in QUERY_PACKAGES
        for file in files("matchlens").joinpath(package, "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_read_sql_files())


def load_statement(name: str) -> str:
    """Load a statement, recursively inlining the statements it references as subqueries."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_statement(match[1])})",
        _read_sql_files()[name],
    )
