"""DuckDB SQL reference implementations that the tests compare query results against.

The statements favour clarity over scalability. A ``-- needs: a, b`` directive lets a statement
select from the results of ``a.sql`` and ``b.sql`` as if they were tables.
"""

from __future__ import annotations

import re
from importlib import resources

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a statement and its dependencies, ready to run against views of the input tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, statement: str) -> None:
        for line in _DEPENDENCY_PATTERN.findall(statement):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency, _read_sql(dependency))
        ctes[name] = f"{name} AS MATERIALIZED (\n{statement.strip()}\n)"

    add_cte("result", sql)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
