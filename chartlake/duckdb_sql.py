"""Load the reference SQL that tests compare query results against.

Each query's SQL is in a file of the same name, in the ``sql`` directory next to its module. It runs
on DuckDB against the input tables and the views in ``sources/sql/input_views.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_INPUT_VIEWS = Path(__file__).parent / "sources" / "sql" / "input_views.sql"


def get_query_sql(query: Callable) -> str | None:
    """Return a query's full reference SQL, or ``None`` if it has none (estimates and models)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_input_views(path.read_text("utf-8")) if path.exists() else None


def with_input_views(select_sql: str) -> str:
    """Prepend the input view definitions to make a SELECT statement self-contained."""
    return f"{_INPUT_VIEWS.read_text('utf-8')}SELECT * FROM (\n{select_sql}\n)"
