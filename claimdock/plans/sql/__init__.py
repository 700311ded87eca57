"""Reference queries in DuckDB SQL that define each job's expected output, one file per job.

The queries favor clarity over scalability; the tests compare each job against them. The files in
`terms/` define CTEs shared by several statements, such as the records of a file.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }


def _resolve_cte_dependencies(statement: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the CTEs a statement transitively depends on, in topological order."""
    referenced = [
        name for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement) if name in ctes
    ]
    ordered = (
        cte
        for name in referenced
        for cte in (*_resolve_cte_dependencies(ctes[name], ctes), name)
    )
    return list(dict.fromkeys(ordered))


def with_ctes(statement: str) -> str:
    """Wrap a statement in a WITH clause that defines the shared CTEs it depends on."""
    ctes = _read_sql_files(_FOLDER / "terms")
    definitions = [
        f"{name} AS (\n{ctes[name]})"
        for name in _resolve_cte_dependencies(statement, ctes)
    ]
    return (
        "WITH "
        + ",\n".join([*definitions, f"result AS (\n{statement})"])
        + "\nSELECT * FROM result"
    )


def load_statement(job: str) -> str:
    return with_ctes((_FOLDER / f"{job}.sql").read_text(encoding="utf-8"))


def load_statements() -> dict[str, str]:
    """Load every reference query with its CTEs, keyed by job name."""
    return {job: load_statement(job) for job in _read_sql_files(_FOLDER)}
