"""Reference SQL for the queries, used to validate their results with DuckDB.

Each statement is a file in the ``sql`` directory next to its query. A ``-- uses: a, b`` line declares
dependencies on other statements, which it reads as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    return set(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the statement ``name`` with all its dependencies inlined."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the direct and transitive dependencies of ``sql`` in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            statement = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(statement) | {name: statement}
    return dependencies
