"""DuckDB SQL equivalents of the queries, used to validate results against a second engine.

Each query's SQL is in a `.sql` file of the same name next to its code. A `-- uses: a, b` line declares other files
that it reads as tables; shared dependencies are in `plans/shared`. Timestamps are timezone-naive UTC.

NaN is detected by string comparison: Parquet statistics exclude NaN, and DuckDB uses them to prune numeric NaN checks.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a query has a SQL file."""
    return name in _find_sql_files()


def _read_with_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies, keyed by name with dependencies first."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _read_with_dependencies(dependency)
    return sql_by_name | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement. Source tables must be registered as views under their own names."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _read_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
