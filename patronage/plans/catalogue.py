"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import (
    approximate,
    campaigns,
    deliveries,
    models,
    preparation,
    profile,
    rankings,
    segments,
    streams,
    upkeep,
    value,
)

_QUERY_MODULES = (
    deliveries,
    profile,
    preparation,
    rankings,
    segments,
    campaigns,
    value,
    models,
    upkeep,
    streams,
    approximate,
)


def discover_queries(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in discover_queries(module).items()
}
