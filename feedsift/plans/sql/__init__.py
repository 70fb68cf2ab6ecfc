"""Independent DuckDB reference queries for the plans, run over the tables in a data directory.

The tests compare each plan's output with its reference query. In a query, ``{{name}}`` expands to
``name.sql`` as a subquery.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its includes."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def has_statement(name: str) -> bool:
    """Return whether the named plan has a reference SQL statement."""
    return files(__name__).joinpath(f"{name}.sql").is_file()
