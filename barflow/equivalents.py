"""Reference SQL implementations of the queries.

A ``NAME.sql`` file next to a query's code defines its expected result in DuckDB SQL, over views
named after the datasets. The statements favour clarity over performance, and the tests validate
the Spark code against them. ``{{other}}`` expands to the contents of ``other.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its includes."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_equivalent_sql(match[1])}", template
    )
