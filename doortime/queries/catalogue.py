"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doortime.queries import (
    curation,
    dashboard,
    estimates,
    history,
    ingestion,
    loading,
    modelling,
    steps,
    streams,
    updating,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    curation,
    loading,
    modelling,
    dashboard,
    history,
    updating,
    streams,
    estimates,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
