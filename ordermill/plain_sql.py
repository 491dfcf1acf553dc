"""Reference DuckDB SQL for each exact query, not optimized for scale.

The statements are stored in a `sql` directory next to the queries. They document the expected
results, and the tests compare the Spark jobs against them. In addition to the source tables, they
can read `all_lines` (lines with a matching order) and `dated_lines` (those with an order date).
"""

import re
from collections.abc import Callable
from importlib.resources import files


def _get_sql_path(query: Callable):
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def has_plain_sql(query: Callable) -> bool:
    """Return whether a query function has reference SQL. Estimates, models and scripts do not."""
    return "." in query.__module__ and _get_sql_path(query).is_file()


def load_plain_sql(query: Callable) -> str:
    """Load the reference SQL for a query function, adding the shared CTEs if needed."""
    statement = _get_sql_path(query).read_text(encoding="utf-8")
    if not re.search(r"\b(all|dated)_lines\b", statement):
        return statement
    all_lines_sql = (files("ordermill.plans") / "sql" / "all_lines.sql").read_text(
        encoding="utf-8"
    )
    return (
        f"WITH all_lines AS (\n{all_lines_sql}),\n"
        "dated_lines AS (SELECT * FROM all_lines WHERE order_date IS NOT NULL)\n"
        f"SELECT * FROM (\n{statement})"
    )
