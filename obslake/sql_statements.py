"""Reference DuckDB queries for validating job results against a second engine.

Each `.sql` file is stored next to its job and references the input tables by name.
A `-- uses: a, b` directive includes other files as CTEs named after those files.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(name: str) -> str:
    """Build the full query for `<name>.sql`, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        [path] = _PACKAGE.glob(f"*/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
