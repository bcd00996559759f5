"""Reference implementations of the jobs in DuckDB SQL, used by tests to verify results. Not designed to scale.

The query for job NAME is in `sql/NAME.sql` next to the job's module. Shared CTEs are defined in
`plans/sql/terms/`, and a query includes them with a `-- uses: TERM, TERM` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Return self-contained SQL statements keyed by job name. Each reads from views named after the tables."""
    paths = (
        path
        for package in ("plans", "streaming")
        for path in (files(__package__) / package / "sql").iterdir()
    )
    statements = {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in paths
        if path.is_file()
    }
    return {name: _with_ctes(statements[name]) for name in sorted(statements)}


def _with_ctes(statement: str) -> str:
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _resolve_ctes(statement).items()
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement})"
        if definitions
        else statement
    )


def _resolve_ctes(statement: str) -> dict[str, str]:
    """Recursively resolve the CTEs a statement uses and return them in dependency order."""
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            cte_sql = (
                files(__package__) / "plans" / "sql" / "terms" / f"{name}.sql"
            ).read_text("utf-8")
            ctes |= {**_resolve_ctes(cte_sql), name: cte_sql}
    return ctes
