"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linework.plans import (
    counters,
    estimates,
    events,
    exports,
    lengths,
    merges,
    numbers,
    quality,
    raw_files,
    records,
    search,
    sorting,
    streams,
    upkeep,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    words,
    lengths,
    sorting,
    numbers,
    counters,
    search,
    raw_files,
    exports,
    records,
    events,
    quality,
    upkeep,
    merges,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return a human-readable listing of query names and docstrings."""
    return "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
    )
