"""Reference DuckDB SQL for some of the corpus queries, written against views of the input tables."""

from importlib.resources import files


def corpus_statements() -> dict[str, str]:
    """Load the bundled SQL statements, keyed by name."""
    sql_files = files("matchlens.llm").joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
