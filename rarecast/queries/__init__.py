"""Predefined queries on the wellbeing survey's tables.

Each takes a session and the directory containing the tables, and returns a DataFrame. Queries that
write output use a new workspace in the session's checkpoint directory. Where a query can be
expressed in SQL, ``sql`` holds a DuckDB reference statement, and the tests compare the results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the reference SQL by query name, expanding each ``$name`` to its shared fragment."""
    sql_dir = files(__name__) / "sql"
    fragments = _read_sql_files(sql_dir / "shared")

    def expand_template(sql: str) -> str:
        template = Template(sql)
        placeholders = template.get_identifiers()
        return template.substitute(
            {name: expand_template(fragments[name]) for name in placeholders}
        )

    return {
        name: expand_template(sql) for name, sql in _read_sql_files(sql_dir).items()
    }


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    filenames = sorted(
        path.name for path in sql_dir.iterdir() if path.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): (sql_dir / name).read_text("utf-8").strip()
        for name in filenames
    }
