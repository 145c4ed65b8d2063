"""Look up lakehouse queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_PACKAGE = Path(__file__).parent


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules. Each takes a session and an input table directory."""
    queries = {}
    for file in _files("queries.py"):
        module = import_module(
            ".".join(file.relative_to(_PACKAGE.parent).with_suffix("").parts)
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


@cache
def sql_files() -> dict[str, Path]:
    """Return the files in all ``sql`` directories, keyed by query name."""
    return {file.stem: file for file in _files("sql/*.sql")}


def load_reference_sql(name: str) -> str:
    """Load a DuckDB query over the input tables, inlining each ``${other}`` file reference as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_reference_sql(match[1])})",
        sql_files()[name].read_text("utf-8"),
    )


def _files(pattern: str) -> list[Path]:
    return sorted(
        file
        for folder in ("plans", "streaming")
        for file in (_PACKAGE / folder).rglob(pattern)
    )
