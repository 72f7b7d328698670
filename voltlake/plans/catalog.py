"""Catalog of named queries and the DuckDB SQL that independently computes their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from voltlake.plans import fleet, layers, live, maintenance, monitoring, serving

NamedQuery = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files("voltlake.plans") / "sql"


def get_named_queries() -> dict[str, NamedQuery]:
    """Return all named queries, keyed by name."""
    return {
        name: member
        for module in (layers, maintenance, serving, monitoring, fleet, live)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_parameters(query: NamedQuery) -> dict[str, object]:
    """Return a named query's keyword-only parameters and their defaults."""
    return inspect.getfullargspec(query).kwonlydefaults or {}


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expand_sql(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the stored SQL for ``name`` as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )


def load_expected_sql(name: str) -> str:
    """Load the SQL for ``name``. It expects a UTC DuckDB session with the input tables as views."""
    return expand_sql((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))
