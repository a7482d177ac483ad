"""Reference implementations of the reports in DuckDB SQL, used to cross-check the Spark jobs.

Each subpackage's ``sql/<name>.sql`` file defines one result, written for clarity rather than
performance. It reads the source tables by name, plus the dependencies declared on its ``-- uses:`` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def read_definition(name: str) -> str:
    """Return the SQL text of a definition."""
    return _files()[name].read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    lines = [
        line.removeprefix(_USES_PREFIX)
        for line in read_definition(name).splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    direct_deps = [dep.strip() for line in lines for dep in line.split(",")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*resolve_dependencies(dep), dep)
        )
    )


def build_standalone_query(name: str) -> str:
    """Build a query for ``name`` that reads only source tables, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{read_definition(cte_name)})"
        for cte_name in (*resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
