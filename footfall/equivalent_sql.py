"""DuckDB SQL equivalents of the built-in queries."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_equivalent_sql(query: Callable) -> str | None:
    """Read ``<query name>.sql`` from the query module's directory, or return None if missing.

    Approximate and model-based queries have no exact SQL equivalent.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text("utf-8") if path.exists() else None
