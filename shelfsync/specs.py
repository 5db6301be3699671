"""Reference implementations of the jobs in DuckDB SQL, used to compute expected results in tests.

Each query is stored in a ``sql`` folder next to the code, in a file named after what it computes.
The queries assume the jobs' default dates and status policy. A ``-- uses: a, b`` line declares
dependencies on other queries, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_spec(name: str) -> bool:
    return name in _find_spec_files()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _find_spec_files()[name].read_text(encoding="utf-8")
    queries = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            queries |= _resolve_dependencies(dependency)
    return queries | {name: sql}
