"""Reference SQL for cross-checking query results against a second engine.

Each query's DuckDB SQL is in ``sql/<query>.sql`` next to its module. The statements share the
definitions in ``sql/definitions.sql`` but are independent of the Spark code: even the catalogs
are duplicated, so that a mapping error cannot go unnoticed by affecting both sides.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).parent / "sql" / "definitions.sql"


def get_sql_path(query: Callable) -> Path:
    """Return the path to a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_query_sql(query: Callable) -> str:
    """Load a query's full reference SQL, which reads from views named after the input tables."""
    return prepend_definitions(get_sql_path(query).read_text(encoding="utf-8"))


def prepend_definitions(select_sql: str) -> str:
    """Prepend the shared definitions to a SELECT statement."""
    return f"{_DEFINITIONS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{select_sql}\n)"
