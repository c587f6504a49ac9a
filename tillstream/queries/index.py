"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.queries import (
    bronze,
    dashboard,
    gold,
    monitors,
    pipelines,
    quality,
    revisions,
    sales,
    silver,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    pipelines,
    bronze,
    silver,
    quality,
    gold,
    dashboard,
    revisions,
    monitors,
    sales,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
