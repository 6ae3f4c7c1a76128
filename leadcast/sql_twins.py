"""DuckDB reference SQL that defines each query's expected result independently of Spark.

Each statement is named after its query, is stored in the adjacent ``sql`` folder, and reads the
tables of a data folder as views. The tests compare the DuckDB and Spark results. A file that
begins with ``-- uses: a, b`` can read the results of files ``a`` and ``b`` as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a self-contained SQL statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            dependencies, sql = sql.removeprefix(_USES_DIRECTIVE).split("\n", 1)
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
