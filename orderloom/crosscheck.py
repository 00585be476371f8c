"""Reference SQL queries for cross-checking job results with DuckDB.

Each package has one file per job in its `sql` folder. The queries favour readability over
performance. They read the input tables as views and reference each other by file name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies prepended as CTEs."""
    ctes = [
        f"{cte} AS (\n{_SQL_FILES[cte].read_text()})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = filter(
        has_statement,
        re.findall(r"\b(?:FROM|JOIN) (\w+)", _SQL_FILES[name].read_text()),
    )
    return [
        dependency for source in sources for dependency in _resolve_dependencies(source)
    ] + [name]
