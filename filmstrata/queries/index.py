"""Registry of built-in queries and their SQL equivalents, keyed by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from filmstrata.queries import (
    bronze,
    genres,
    gold,
    history,
    predictions,
    promotion,
    silver,
    streams,
)

_QUERY_MODULES = (
    bronze,
    silver,
    gold,
    genres,
    promotion,
    history,
    streams,
    predictions,
)
_SQL_FOLDER = files("filmstrata.queries") / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries by name, in module order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in public_functions(module).items()
    }


def all_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL over the dataset tables for each query that has it."""
    sql_files = {name: _SQL_FOLDER / f"{name}.sql" for name in all_queries()}
    return {
        name: with_shared_ctes(file.read_text("utf-8"))
        for name, file in sql_files.items()
        if file.is_file()
    }


def with_shared_ctes(statement: str) -> str:
    """Wrap `statement` in a subquery and prepend the shared CTEs."""
    shared_ctes = (_SQL_FOLDER / "shared_relations.sql").read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions of `module` in definition order, excluding imports."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
