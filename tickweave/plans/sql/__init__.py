"""Reference DuckDB SQL queries over the input tables, used to validate the Spark plans.

The statements favour clarity over performance and require a UTC session time zone. A header line
``-- uses: a, b as c`` includes other statements as CTEs, in order. A CTE shadows any input table of the
same name in the statements that follow, so one statement's logic can be applied to another's output.
Statements listed in ``-- uses apart: a, b`` resolve their dependencies in their own isolated scope.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _read_sql(name: str, sql_dir: Path = _SQL_DIR) -> str:
    return (sql_dir / f"{name}.sql").read_text(encoding="utf-8")


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for header in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in header.split(", "):
            name, _, alias = dependency.partition(" as ")
            _collect_dependencies(_read_sql(name), ctes)
            ctes.setdefault(alias or name, _read_sql(name))


def build_statement(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Return the statement in ``<name>.sql`` with all of its dependencies inlined as CTEs."""
    sql = _read_sql(name, sql_dir)
    isolated_headers = re.findall(r"^-- uses apart: (.*)$", sql, re.MULTILINE)
    ctes = {
        dependency: build_statement(dependency)
        for header in isolated_headers
        for dependency in header.split(", ")
    }
    _collect_dependencies(sql, ctes)
    for cte_name, cte_sql in reversed(ctes.items()):
        sql = f"WITH {cte_name} AS (\n{cte_sql})\nSELECT * FROM (\n{sql})"
    return sql
