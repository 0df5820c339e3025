"""Reference SQL for cross-checking query results against DuckDB.

Each package has a ``sql`` directory with one file per result. The statements reference dataset
tables by name, and a ``${name}`` placeholder expands to another file's statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def crosscheck_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_SQL_FILES)


def crosscheck_sql(name: str) -> str:
    """Return the reference SQL for ``name`` with placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{crosscheck_sql(match[1])})", template
    )
