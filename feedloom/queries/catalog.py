"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedloom.queries import (
    articles,
    experiments,
    feed,
    lists,
    ranking,
    recall,
    similarity,
    streams,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            articles,
            similarity,
            users,
            recall,
            lists,
            ranking,
            feed,
            experiments,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
