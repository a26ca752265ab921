"""Load the DuckDB reference SQL used to test query results.

Each query's SQL is in the ``sql`` directory next to its module, in a file named after the function.
It references the tables in a data directory by name and shares no logic with the Spark code.
A ``{{name}}`` placeholder includes another of the library's SQL files as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if the query has no exact expected result."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def load_sql(name: str) -> str:
    """Load the library's ``{name}.sql`` file and expand its includes."""
    (path,) = _SQL_DIR.glob(f"**/sql/{name}.sql")
    return _expand_includes(path)


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
