"""Load the reference DuckDB SQL that tests use to compute each query's expected result.

Each statement is stored in ``sql/NAME.sql`` next to the query's code and reads the input tables by
name. It can declare dependencies on other statements in a line that starts with ``-- uses:``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def expected_sql(name: str) -> str:
    """Return the named statement with its dependencies inlined, so it requires only the input tables."""
    return with_dependency_ctes(statement_files()[name].read_text(encoding="utf-8"))


def with_dependency_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in (
            name.strip()
            for line in _USES_PATTERN.findall(sql)
            for name in line.split(",")
        ):
            if name not in dependencies:
                body = statement_files()[name].read_text(encoding="utf-8")
                resolve_dependencies(body)
                dependencies[name] = body

    resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
