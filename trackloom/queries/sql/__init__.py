"""Independent DuckDB SQL reference implementations of the queries, run on views named after the input tables.

``<name>.sql`` implements the query of that name; files that start with an underscore are shared fragments. Within
a statement, the ``{{name}}`` placeholder includes another statement as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and not name.startswith("_")
    )


def render_sql(name: str) -> str:
    """Return the named SQL statement with its subquery placeholders expanded recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
