"""Loader for the DuckDB SQL statements stored alongside the queries.

A statement can declare dependencies on others in a ``-- uses:`` line; they are inlined as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` from this package or ``extra_dirs`` and return it with its dependencies inlined as CTEs."""
    sql_files = {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
