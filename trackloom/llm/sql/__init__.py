"""Independent DuckDB SQL reference implementations of selected corpus queries, over views named after the input tables.

A ``{{name}}`` placeholder in a statement expands to the named statement as a subquery. Files with a leading underscore
are fragments used only as subqueries.
"""

import re
from importlib.resources import files


def load_statement(name: str, **overrides: str) -> str:
    """Load the named query and expand its placeholders. Subqueries in ``overrides`` take precedence over their files."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{overrides.get(match[1]) or load_statement(match[1])})",
        template,
    )
