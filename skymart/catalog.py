"""Catalog of named queries, discovered from the public functions of each `queries` module.

Each query takes a session and a directory of Parquet tables, and returns a DataFrame.
"""

import datetime
import inspect
from collections.abc import Callable, Iterable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "sources",
    "cleaning",
    "staging",
    "warehouse",
    "reports",
    "plans",
    "quality",
    "analytics",
    "network",
    "models",
    "streaming",
)

# Parsers for string parameter values, keyed by the parameter's type annotation.
_PARAMETER_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str | None: str,
    datetime.date: datetime.date.fromisoformat,
}


class ParameterError(ValueError):
    """Raised when a query parameter is unknown or its value is invalid."""


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline order."""
    modules = (
        import_module(f"skymart.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_parameter_defaults(query: Query) -> dict[str, object]:
    """Return the default value of each parameter that can be parsed from a string."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.annotation in _PARAMETER_PARSERS
    }


def bind_parameters(query: Query, overrides: Iterable[str]) -> Query:
    """Parse name=value overrides such as 'more_than=10' and bind them to the query."""
    defaults = get_parameter_defaults(query)
    values = {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in defaults:
            valid_names = ", ".join(defaults) or "no parameters"
            raise ParameterError(f"{query.__name__} takes {valid_names}, not {name}.")
        try:
            values[name] = _PARAMETER_PARSERS[query.__annotations__[name]](raw_value)
        except ValueError as error:
            raise ParameterError(f"Bad value for {name}: {error}") from None
    return partial(query, **values)
