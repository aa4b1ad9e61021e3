"""The query registry, and the reference SQL that defines the expected results of most queries.

Each file in `sql/` is a single DuckDB SELECT, written for clarity rather than speed; the tests
compare the Spark results against it. An optional first line, `-- uses: a, b`, lists other files
that it reads as tables. `{{name}}` inlines another file's full statement, which resolves against
the tables in scope at that point.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from chartmill.queries import (
    browsing,
    charts,
    enrichment,
    learning,
    loading,
    overlap,
    quality,
    streams,
    taste,
    warehouse,
)

_MODULES = (
    quality,
    loading,
    enrichment,
    warehouse,
    overlap,
    charts,
    taste,
    browsing,
    streams,
    learning,
)
_SQL_DIR = resources.files(__package__) / "sql"


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL; estimates, models and narratives do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_query_sql(name: str) -> str:
    """Build a query's SQL as one statement over the raw input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(
            cte_name, re.sub(r"{{(\w+)}}", lambda match: get_query_sql(match[1]), sql)
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
