"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from railclock.queries import (
    delays,
    geography,
    lake,
    learning,
    quality,
    star,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (
            lake,
            star,
            warehouse,
            delays,
            geography,
            quality,
            learning,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
