"""Reference implementations of the archive queries in plain DuckDB SQL.

The statements follow the definitions exactly, without the optimizations used in the Spark jobs,
so they serve as both a specification and a test oracle. They read the archive tables as views.
"""

from importlib.resources import files

_SHARED_SQL_NAME = "parsed_inputs"


def build_statement(query_name: str) -> str:
    """Build the full SQL statement for a query by prepending the shared parsing CTEs."""
    return f"{_read_sql(_SHARED_SQL_NAME)}SELECT * FROM (\n{_read_sql(query_name)})"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    filenames = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {name.removesuffix(".sql") for name in filenames} - {_SHARED_SQL_NAME}
    )


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
