"""DuckDB SQL reference implementations of the built-in queries, used by the tests to verify results.

Each statement is a file `<package>/sql/<name>.sql` that queries the tables of a data folder. A line
`-- uses: a, b` makes the named statements available as CTEs. `{{a}}` inlines a complete statement,
which then reads any table that the enclosing statement has redefined.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the named statement with all its dependencies resolved."""
    return with_dependency_ctes(_render_sql(name))


def with_dependency_ctes(sql: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(statement))):
            if name not in ctes:
                collect_dependencies(_render_sql(name))
                ctes[name] = f"{name} AS (\n{_render_sql(name)})"

    collect_dependencies(sql)
    return _USES_PATTERN.sub(
        "", f"WITH {', '.join(ctes.values())} SELECT * FROM (\n{sql})" if ctes else sql
    )


def _render_sql(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
