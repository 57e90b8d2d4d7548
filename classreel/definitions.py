"""Reference implementations of the jobs in DuckDB SQL, used as documentation and as test oracles.

Each file in ``plans/sql`` and ``streaming/sql`` is one query over the input tables and is named for what it computes.
A ``-- uses: a, b`` line declares dependencies on other files' queries and makes them available by name.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> set[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return set(_load_sql_definitions())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql_definitions()[cte_name]
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
