"""Reference DuckDB queries for some jobs, written against views named after the tables.

They are used to cross-check the Spark results. Timestamps are returned as timezone-naive UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    """Return whether the job ``name`` has a reference query."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Read ``name.sql``, recursively replacing each ``${other}`` with the SQL in ``other.sql``."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: "\n" + load_sql(match.group(1)), template
    )
