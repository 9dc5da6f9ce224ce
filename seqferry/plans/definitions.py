"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark code.

``sql/<module>/<name>.sql`` selects from the input tables and from the dependencies listed in its ``-- uses:``
line. The statements favour readability over performance and share no code with the Spark implementation.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def _read_sql(name: str) -> str:
    return next(_SQL_DIR.glob(f"*/{name}.sql")).read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", _read_sql(name), re.MULTILINE))
    )
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def has_sql_definition(name: str) -> bool:
    return any(_SQL_DIR.glob(f"*/{name}.sql"))


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
